"""Jobs that apply record updates and corrections to stored tables."""
