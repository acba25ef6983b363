"""Generators for randomly obfuscated PII. All addresses and numbers are synthetic test data."""

import re
from random import Random

UNITS = "zero one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()


def generate_identifier(kind: str, rng: Random) -> str:
    digits = "".join(rng.choices("0123456789", k=14))
    if kind == "email":
        name = rng.choice("._-").join(rng.sample(["kim", "lee", "sam", "ada7"], 2))
        return f"{name}@{rng.choice(['', 'mail.', 'my-box.'])}example.org"
    if kind == "ip":
        return (
            f"{rng.choice(['192.0.2', '198.51.100', '203.0.113'])}.{rng.randrange(256)}"
        )
    if kind == "phone":
        return f"+44 7700 900{digits[:3]}"
    luhn_digits = "".join(str(int(d) * (2 - i % 2)) for i, d in enumerate(f"4{digits}"))
    return " ".join(re.findall("....", f"4{digits}{-sum(map(int, luhn_digits)) % 10}"))


def number_to_words(number: int) -> str:
    if number >= 100:
        suffix = f" and {number_to_words(number % 100)}" if number % 100 else ""
        return f"{UNITS[number // 100]} hundred{suffix}"
    if number >= 20:
        return TENS[number // 10 - 2] + (
            f"-{UNITS[number % 10]}" if number % 10 else ""
        )
    return (UNITS + TEENS)[number]


def spelled(text: str) -> str:
    return re.sub(
        "[0-9]+", lambda match: " ".join(UNITS[int(d)] for d in match[0]), text
    )


def read_in_pairs(text: str) -> str:
    def pair_to_words(pair: str) -> str:
        if pair == pair[0] * 2:
            return f"double {spelled(pair[0])}"
        return spelled(pair) if pair[0] == "0" else number_to_words(int(pair))

    return "plus " * text.count("+") + ", ".join(
        map(pair_to_words, re.findall("[0-9]{1,2}", text))
    )


def make_symbol_replacer(template: str):
    names = {"@": "at", ".": "dot", "_": "underscore", "-": "dash"}
    return lambda text: "".join(
        template.format(names[c]) if c in names else c for c in text
    )


FORMAT_OBFUSCATIONS = {
    "bare words": (("email", "ip"), make_symbol_replacer(" {} ")),
    "bracketed words": (("email", "ip"), make_symbol_replacer(" [{}] ")),
    "spaced out": (("email", "ip"), " ".join),
    "percent escapes": (
        ("email", "ip"),
        lambda text: "".join(f"%{ord(c):02X}" for c in text),
    ),
    "references": (
        ("email", "card"),
        lambda text: "".join(f"&#{ord(c)};" for c in text),
    ),
    "spelled": (("card", "phone"), spelled),
    "read in pairs": (("card", "phone"), read_in_pairs),
    "read aloud": (
        ("ip",),
        lambda text: " dot ".join(number_to_words(int(n)) for n in text.split(".")),
    ),
    "odd separators": (("card",), lambda text: text.replace(" ", " / ")),
}
CHARACTER_OBFUSCATIONS = (
    str,
    str.upper,
    lambda text: text.translate(str.maketrans("aeo", "аео")),
    lambda text: "".join(c if c == " " else chr(ord(c) + 0xFEE0) for c in text),
    "\u200b".join,
    "\u0336".join,
)


def inject_identifiers(
    texts: list[str], format_name: str
) -> list[tuple[str, tuple[str, int, int]]]:
    """Insert an obfuscated identifier into each text and return ``(text, span)`` pairs."""
    rng, (kinds, reformat), samples = (
        Random(format_name),
        FORMAT_OBFUSCATIONS[format_name],
        [],
    )
    for text in texts:
        kind = rng.choice(kinds)
        offset = text.rfind(" ", 0, rng.randrange(len(text) + 1)) + 1
        obfuscated = rng.choice(CHARACTER_OBFUSCATIONS)(
            reformat(generate_identifier(kind, rng))
        )
        span = kind, offset + 2, offset + 2 + len(obfuscated)
        samples.append((f"{text[:offset]}; {obfuscated}; {text[offset:]}", span))
    return samples
