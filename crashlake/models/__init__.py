"""Models trained on crash records, and the jobs that fit, save and apply them."""
