"""Generate labelled training data by injecting synthetic PII into passages from an unlabelled corpus.

Names, keys and numbers are randomly generated, so the model cannot memorise them and has to learn from their shape,
context and other mentions. Similar values in neutral contexts serve as hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Sequence

from crashlake.llm.pii_patterns import Span

# Cue phrases that introduce each kind of PII, in English, German, French and Spanish.
CUE_TEMPLATES = {
    "name": (
        *(
            f"{title} {{}}"
            for title in (
                "Mr.",
                "Mrs.",
                "Ms.",
                "Dr.",
                "Prof.",
                "Mr",
                "Dear",
                "Herr",
                "Frau",
            )
        ),
        *(f"{title} {{}}" for title in ("Monsieur", "Madame", "Señor", "Señora")),
        *(
            f"{phrase} {{}}"
            for phrase in (
                "my name is",
                "My name is",
                "ich heiße",
                "je m'appelle",
                "me llamo",
            )
        ),
        *(
            f"{phrase} {{}}"
            for phrase in (
                "Name:",
                "Patient:",
                "signed by",
                "written by",
                "Regards,",
                "Sincerely,",
            )
        ),
    ),
    "secret": (
        *(
            f'{key} = "{{}}"'
            for key in ("token", "secret", "password", "api_key", "access_key")
        ),
        *(
            f"{key}{separator}{{}}"
            for key in ("token", "secret", "password", "api_key")
            for separator in ("=", ": ")
        ),
        "password is {}",
        "Bearer {}",
    ),
    "number": tuple(
        f"{phrase} {{}}"
        for phrase in (
            "call",
            "phone",
            "Phone:",
            "Tel.",
            "fax",
            "SSN",
            "SSN:",
            "passport",
            "account number",
            "IBAN",
        )
    ),
}
# Contexts in which values of the same shape are not PII.
NEUTRAL_TEMPLATES = {
    "name": (
        "{}",
        "{}",
        "the {}",
        "in {}",
        "of {}",
        "is {}",
        "by {}",
        "and, {}",
        "Note: {}",
        ". {}",
        "\n{}",
        "| {} |",
    ),
    "secret": ("{}", "commit {}", "sha256: {}", 'id = "{}"', "build={}", "is {}"),
    "number": (
        "{}",
        "{}",
        "order {}",
        "ISBN {}",
        "page {}",
        "part number {}",
        "Total: {}",
        ". {}",
    ),
}
# Cues that also occur without PII, as in "call me later" or "written by the team".
_AMBIGUOUS_CUES = (
    "call {}",
    "phone {}",
    "passport {}",
    "signed by {}",
    "written by {}",
)
# Number of most frequent corpus words to use as negative examples after ambiguous cues.
_NUM_COMMON_WORDS = 100
# Formats of non-PII numbers, where # is a digit placeholder.
_NON_PII_NUMBER_FORMATS = (
    "#",
    "##",
    "19##",
    "#.#",
    "Version #.#",
    "v#.##",
    "#,###",
    "##:##",
    "20##-##-##",
    "##.##.###.#",
    "(###)",
)
# Real keys and numbers in the corpus are unlabelled, so only words without digits are used. Capping the word length
# also bounds the length of each example.
_PLAIN_WORD = re.compile(r"(?<!\S)[^\s\d]{1,40}(?:\s|$)")
_FALLBACK_TEXT = "This line stands in for ordinary prose. It says little, and it is used when no corpus is at hand."


def generate_synthetic_examples(
    corpus: Sequence[str], count: int = 6000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts with labelled spans, using passages from ``corpus`` as context."""
    rng = random.Random(seed)
    tokenized_docs = list(filter(None, map(_PLAIN_WORD.findall, corpus))) or [
        _PLAIN_WORD.findall(_FALLBACK_TEXT)
    ]
    word_counts = Counter(word.strip() for words in tokenized_docs for word in words)
    common_words = [
        word.lower() for word, _ in word_counts.most_common(_NUM_COMMON_WORDS)
    ]
    return [
        _generate_example(rng.choice(tokenized_docs), common_words, rng)
        for _ in range(count)
    ]


def _generate_example(
    words: list[str], common_words: list[str], rng: random.Random
) -> tuple[str, list[Span]]:
    mentions = []
    for kind in rng.choices(list(CUE_TEMPLATES), weights=(3, 1, 1), k=4):
        value = _generate_fake_value(kind, rng)
        label = kind if rng.random() < 0.4 else None
        value = value.lower() if rng.random() < 0.2 else value
        mentions.append(
            (
                rng.choice((CUE_TEMPLATES if label else NEUTRAL_TEMPLATES)[kind]),
                value,
                label,
            )
        )
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            variant = (
                rng.choice((value, value.split()[-1])) if kind == "name" else value
            )
            (variant,) = rng.choices(
                (variant, variant.upper(), variant.lower()), weights=(7, 1, 2)
            )
            mentions.append((rng.choice(NEUTRAL_TEMPLATES[kind]), variant, label))
    heading = " ".join(word.strip() for word in rng.choices(words, k=rng.randint(2, 6)))
    mentions.append(("{}", rng.choice((heading.upper(), heading.title())), None))
    mentions.append(
        ("{}", _fill_random_digits(rng.choice(_NON_PII_NUMBER_FORMATS), rng), None)
    )
    if rng.random() < 0.3:
        mentions.append(
            (
                rng.choice(_AMBIGUOUS_CUES),
                f"{rng.choice(common_words)} {_generate_fake_word(rng).lower()}",
                None,
            )
        )
    rng.shuffle(mentions)

    # Add out-of-vocabulary (OOV) words to some passages so the model does not treat every unseen word as PII.
    oov_words = [
        f"{_generate_fake_word(rng).lower()} " for _ in range(rng.choice((3, 10, 30)))
    ]
    oov_rate = rng.choice((0, 0.2, 0.8))
    # End most texts with an OOV word so the model does not learn the final position as a cue.
    if rng.random() < 0.8:
        mentions.append(("{}", rng.choice(oov_words).strip(), None))
    text, spans, position = "", [], rng.randrange(len(words))
    for template, value, label in mentions:
        length = rng.randint(1 if text else 0, 14)
        passage = [words[(position + offset) % len(words)] for offset in range(length)]
        passage = [
            rng.choice(oov_words) if rng.random() < oov_rate else word
            for word in passage
        ]
        text += "".join(passage).rstrip() + " " * bool(length)
        position += length
        prefix, _, suffix = template.partition("{}")
        if label:
            spans.append(Span(label, len(text + prefix), len(text + prefix + value)))
        text += prefix + value + suffix + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    return text.rstrip(), spans


def _generate_fake_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        return " ".join(_generate_fake_word(rng) for _ in range(rng.choice((1, 2, 2))))
    if kind == "secret" and rng.random() < 0.5:
        return "".join(
            _generate_fake_word(rng) for _ in range(rng.choice((1, 1, 2, 4)))
        ).lower()
    if kind == "secret":
        alphabet = rng.choice(
            ("0123456789abcdef", string.ascii_letters + string.digits)
        )
        return _fill_random_digits(
            "".join(rng.choices(alphabet, k=rng.choice((7, 11, 19, 31, 39, 63)))) + "#",
            rng,
        )
    number_formats = (
        "###-####",
        "###-###-####",
        "###-##-####",
        "#########",
        "#" * 16,
        "DE" + "#" * 20,
    )
    return _fill_random_digits(rng.choice(number_formats), rng)


def _fill_random_digits(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(string.digits) if character == "#" else character
        for character in template
    )


def _generate_fake_word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou") for _ in range(5)
    )
    return "".join(syllables)[: rng.randint(3, 10)].capitalize()
