"""Text deobfuscation that tracks character offsets back to the original text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic and Greek homoglyphs of Latin letters, plus non-ASCII full stops and the minus sign.
CONFUSABLES = {
    "аеіјорсухѕһԁ": "aeijopcyxshd",
    "АВЕІЈКМНОРСТХЅ": "ABEIJKMHOPCTXS",
    "αινορυ": "aivopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。｡−": "..-",
}
# The names of 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero|oh|null|zéro|cero",
    "one|eins|uno|un",
    "two|zwei|zwo|deux|dos",
    "three|drei|trois|tres",
    "four|vier|quatre|cuatro",
    "five|fünf|cinq|cinco",
    "six|sechs|seis",
    "seven|sieben|sept|siete",
    "eight|acht|huit|ocho",
    "nine|neun|neuf|nueve",
)
# Other English words used in spelled-out numbers.
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
REPEAT_COUNTS = {"double": 2, "triple": 3}
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|punto"
DASH_NAMES = "dash|hyphen"
# Labels that precede an email address, and words that precede a website ("more at example.org").
ADDRESS_LABELS = "mailto|e-?mail|mail|from|to|cc"
SITE_WORDS = (
    "also|and|apply|are|but|details|docs|documentation|download|free|here|is|it|live|look|me|more"
    "|now|online|only|or|page|register|report|see|shop|site|source|them|this|up|us|view|was|watch"
    "|[a-z]{4,}(?:able|ed|ing)"
)

# Only percent escapes of email address characters match, so ordinary URLs are left unchanged.
_ESCAPE_PATTERN = (
    r"&#[0-9]{2,3};|&#[xX][0-9A-Fa-f]{2};|&(?:commat|period|plus);"
    r"|%(?i:2[BDE]|3[0-9]|4[0-9A-F]|5[0-9AF]|6[1-9A-F]|7[0-9A])"
)
_NUMBER_WORD_VALUES = {
    **{
        name: digit
        for digit, names in enumerate(DIGIT_NAMES)
        for name in names.split("|")
    },
    **dict(zip(TEENS, range(10, 20))),
    **dict(zip(TENS, range(20, 100, 10))),
}
_DIGIT_NAME_PATTERN = "|".join(DIGIT_NAMES)
_UNIT_PATTERN = "|".join(names.partition("|")[0] for names in DIGIT_NAMES[1:])
_TWO_DIGIT_PATTERN = (
    rf"(?:{'|'.join(TENS)})(?:[ -](?:{_UNIT_PATTERN}))?|{'|'.join(TEENS)}"
)
_THREE_DIGIT_PATTERN = rf"(?:{_UNIT_PATTERN}) hundred(?: (?:and )?(?:{_TWO_DIGIT_PATTERN}|{_UNIT_PATTERN}))?"
_REPEATED_DIGIT_PATTERN = rf"(?:{'|'.join(REPEAT_COUNTS)})[ -](?:{_DIGIT_NAME_PATTERN})"
_DIGIT_SEPARATOR_PATTERN = r"[ (),.-]{0,3}"
_SPELLED_NUMBER_PATTERN = rf"(?<![^\W\d_])(?:{_REPEATED_DIGIT_PATTERN}|{_THREE_DIGIT_PATTERN}|{_TWO_DIGIT_PATTERN}|{_DIGIT_NAME_PATTERN})(?![^\W\d_])"
_SPELLED_NUMBER_RE = re.compile(_SPELLED_NUMBER_PATTERN, re.IGNORECASE)
_NUMERAL_PATTERN = rf"(?:(?<![0-9])[0-9]++|{_SPELLED_NUMBER_PATTERN})"
_NUMBER_RE = re.compile(
    rf"{_NUMERAL_PATTERN}(?:{_DIGIT_SEPARATOR_PATTERN}{_NUMERAL_PATTERN})++",
    re.IGNORECASE,
)
_PLUS_RE = re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE)
_SPACED_CHARS_RE = re.compile(r"(?<![\w@.+-])[\w@.+-](?: [\w@.+-](?!\w)){6,}+")
_CARD_SEPARATOR_PATTERN = r" ?[._/*|-] ?"
_GROUPED_CARD_PATTERN = (
    rf"\b[3-6][0-9]{{3}}(?:{_CARD_SEPARATOR_PATTERN}[0-9]{{4}}){{3}}\b"
)


def _bracketed_pattern(names: str) -> str:
    return rf" ?[\[({{<] ?(?:{names}) ?[\])}}>] ?|_(?:{names})_"


_SPELLED_DOT_PATTERN = (
    rf"{_bracketed_pattern(DOT_NAMES + r'|point|\.')}| (?:{DOT_NAMES}) "
)
_SYMBOL_PATTERN = rf"({_bracketed_pattern(AT_NAMES + '|@')}| @ )|({_SPELLED_DOT_PATTERN}| \. )| (?:{AT_NAMES}) "
_SYMBOL_IN_WORD_RE = re.compile(
    rf"(?<=[a-z0-9])(?:{_SYMBOL_PATTERN})(?=[a-z0-9])", re.IGNORECASE
)
_JOINER_NAMES = f"underscore|{DASH_NAMES}"
_JOINER_PATTERN = rf"{_bracketed_pattern(_JOINER_NAMES)}| (?:{_JOINER_NAMES}) "
_JOINER_IN_WORD_RE = re.compile(
    rf"(?<=[a-z0-9])(?:{_JOINER_PATTERN})(?=[a-z0-9])", re.IGNORECASE
)
_SPELLED_DOMAIN_RE = re.compile(
    rf"(?!(?:the|an?|this|that|each|every) )[a-z0-9.-]++(?:{_SPELLED_DOT_PATTERN})",
    re.IGNORECASE,
)
_PLAIN_DOMAIN_RE = re.compile(
    r"[a-z0-9-]++(?:\.[a-z0-9-]++)++(?![@/_%+])", re.IGNORECASE
)
_LOCAL_PART_RE = re.compile(
    r"""(?<![^\s<(\["])[a-z]++[._][a-z0-9._]++\Z""", re.IGNORECASE
)
_MAX_LOCAL_PART_LENGTH = 64
_DELIMITED_LOCAL_PART_RE = re.compile(
    rf"""(?:(?P<opening>[<>(\["])|\b(?:{ADDRESS_LABELS}): *+)(?P<handle>[a-z0-9._+-]++)\Z""",
    re.IGNORECASE,
)
_CLOSING_DELIMITERS = dict(["<>", "><", "()", "[]", '""'])
_SITE_WORD_RE = re.compile(SITE_WORDS, re.IGNORECASE)
_FILE_NAME_RE = re.compile(r"/[\w.+-]*+\Z")

Edit = tuple[int, int, str]


class _OffsetShift(NamedTuple):
    """The span of a replacement in the edited text, and the span it replaced."""

    start: int
    end: int
    old_start: int
    old_end: int


@dataclass(frozen=True)
class TracedText:
    """Text with the offset shifts from each editing step that produced it."""

    text: str
    steps: tuple[list[_OffsetShift], ...] = ()

    def edited(self, edits: Iterable[Edit]) -> TracedText:
        """Apply ``(start, end, replacement)`` edits, which must be sorted and non-overlapping."""
        parts, shifts, read_pos, write_pos = [], [], 0, 0
        for start, end, replacement in edits:
            write_pos += start - read_pos
            parts += [self.text[read_pos:start], replacement]
            shifts.append(
                _OffsetShift(write_pos, write_pos + len(replacement), start, end)
            )
            read_pos = end
            write_pos = write_pos + len(replacement)
        return TracedText(
            "".join([*parts, self.text[read_pos:]]), (*self.steps, shifts)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``[start, end)`` to the shortest span of the original text that produced it."""
        for shifts in reversed(self.steps):
            start = _source_span(shifts, start)[0]
            end = _source_span(shifts, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> TracedText:
    """Apply all transducers to ``text``. They are chained, so obfuscations may be nested."""
    traced = TracedText(text.translate(_homoglyph_table()))
    for transducer in (
        _strip_invisible_chars,
        _decode_escapes,
        _collapse_spaced_chars,
        _replace_spelled_joiners,
        _replace_spelled_symbols,
        _replace_spelled_digits,
        _replace_spelled_plus,
        _normalize_card_separators,
    ):
        traced = traced.edited(transducer(traced.text))
    return traced


@cache
def disguise_pattern() -> str:
    """Return an RE2 pattern matching any text ``deobfuscate`` changes, with few false positives."""
    special_chars = "".join(
        rf"\x{{{code_point:x}}}"
        for code_point in (*_homoglyph_table(), *map(ord, _invisible_chars()))
    )
    number_word = rf"(?:{'|'.join([*_NUMBER_WORD_VALUES, *REPEAT_COUNTS])}|hundred)"
    word_patterns = (
        _JOINER_PATTERN,
        _bracketed_pattern(AT_NAMES + "|@"),
        rf" [@.] |{_SPELLED_DOT_PATTERN}| (?:{AT_NAMES}) [a-z0-9-]+\.[a-z0-9-]|plus ?[0-9]",
        rf"\b{number_word}{_DIGIT_SEPARATOR_PATTERN}[0-9]|(?:\b{number_word}|_{number_word}|[0-9]){_DIGIT_SEPARATOR_PATTERN}{number_word}(?:[^a-z]|$)|_{number_word}{_DIGIT_SEPARATOR_PATTERN}\d",
    )
    return f"[{special_chars}]|{_ESCAPE_PATTERN}|{_GROUPED_CARD_PATTERN}|(?i:{'|'.join(word_patterns)})"


@cache
def _homoglyph_table() -> dict[int, str]:
    """Map each homoglyph to a single ASCII character, so translation preserves offsets."""
    table = {}
    for char in map(chr, range(0x80, 0x20000)):
        normalized = unicodedata.normalize("NFKC", char)
        if char.isdigit():
            normalized = str(unicodedata.digit(char))
        elif unicodedata.category(char) == "Pd":
            normalized = "-"
        if len(normalized) == 1 and normalized.isascii():
            table[ord(char)] = normalized
    for homoglyphs, ascii_chars in CONFUSABLES.items():
        table.update(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return table


@cache
def _invisible_chars() -> str:
    """Return format characters (e.g. the zero-width space), enclosing marks, combining underline
    and strikethrough marks, and variation selectors."""
    chars = map(chr, range(0x80, 0x10000))
    marks = (char for char in chars if unicodedata.category(char) in ("Cf", "Me"))
    return "".join((*marks, *map(chr, (*range(0x332, 0x339), *range(0xFE00, 0xFE10)))))


def _strip_invisible_chars(text: str) -> Iterator[Edit]:
    return (
        (*match.span(), "") for match in re.finditer(f"[{_invisible_chars()}]+", text)
    )


def _decode_escapes(text: str) -> Iterator[Edit]:
    return (
        (*m.span(), unquote(html.unescape(m[0])))
        for m in re.finditer(_ESCAPE_PATTERN, text)
    )


def _collapse_spaced_chars(text: str) -> Iterator[Edit]:
    """Remove the spaces from an address written ``l i k e @ t h i s . o n e``."""
    for match in _SPACED_CHARS_RE.finditer(text):
        if " @ " in match[0] or " . " in match[0]:
            yield from (
                (pos, pos + 1, "") for pos in range(match.start() + 1, match.end(), 2)
            )


def _replace_spelled_joiners(text: str) -> Iterator[Edit]:
    for match in _JOINER_IN_WORD_RE.finditer(text):
        yield *match.span(), "_" if "underscore" in match[0].lower() else "-"


def _replace_spelled_symbols(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)`` and similar with their symbols. A bare "at" is common in prose,
    so it is replaced only before a domain with a spelled-out dot, or between a local part and a
    domain. The same applies to ``_at_`` in a file name."""
    for match in _SYMBOL_IN_WORD_RE.finditer(text):
        start, end = match.span()
        if match[2]:
            yield start, end, "."
        elif match[1] and not _is_in_file_name(text, start):
            yield start, end, "@"
        elif _SPELLED_DOMAIN_RE.match(text, end) or _follows_local_part(
            text, start, end
        ):
            yield start, end, "@"


def _is_in_file_name(text: str, start: int) -> bool:
    search_start = max(0, start - _MAX_LOCAL_PART_LENGTH)
    return text[start] == "_" and bool(_FILE_NAME_RE.search(text, search_start, start))


def _follows_local_part(text: str, start: int, end: int) -> bool:
    """Check whether the span lies between an email local part and a domain. The local part must
    look like ``first.last``, follow a label such as "Email:", or be enclosed with its domain in
    brackets, quotes or a markup element."""
    search_start = max(0, start - _MAX_LOCAL_PART_LENGTH)
    if not (domain := _PLAIN_DOMAIN_RE.match(text, end)):
        return False
    if _LOCAL_PART_RE.search(text, search_start, start):
        return True
    local_part = _DELIMITED_LOCAL_PART_RE.search(text, search_start, start)
    if not local_part or not text.startswith(
        _CLOSING_DELIMITERS.get(local_part["opening"], ""), domain.end()
    ):
        return False
    return local_part["opening"] in ("<", None) or not _SITE_WORD_RE.fullmatch(
        local_part["handle"]
    )


def _replace_spelled_digits(text: str) -> Iterator[Edit]:
    """Convert number words within a number to digits, joining adjacent ones. A single number word
    at the start or end is left unchanged, since it may be an ordinary word such as an article.
    """
    for number in _NUMBER_RE.finditer(text):
        matches = list(_SPELLED_NUMBER_RE.finditer(text, *number.span()))
        if len(matches) == 1 and matches[0][0] in _first_and_last_words(number[0]):
            continue
        prev_end = None
        for match in matches:
            is_adjacent = prev_end is not None and not text[
                prev_end : match.start()
            ].strip(" ,-")
            yield (
                prev_end if is_adjacent else match.start()
            ), match.end(), _words_to_digits(match[0])
            prev_end = match.end()


def _words_to_digits(phrase: str) -> str:
    """Convert "five", "double five", "fifty-five" or "two hundred and fifty-five" to digits."""
    words, value = re.split("[ -]", phrase.lower()), 0
    for word in words:
        value = (
            value * 100
            if word == "hundred"
            else value + _NUMBER_WORD_VALUES.get(word, 0)
        )
    return str(value) * REPEAT_COUNTS.get(words[0], 1)


def _first_and_last_words(number: str) -> tuple[str, str]:
    words = re.split(r"[(),.-]* [ (),.-]*", number)
    return words[0], words[-1]


def _replace_spelled_plus(text: str) -> Iterator[Edit]:
    return ((*match.span(), "+") for match in _PLUS_RE.finditer(text))


def _normalize_card_separators(text: str) -> Iterator[Edit]:
    """Replace separators with hyphens in card-like numbers made of four groups of four digits."""
    for card in re.finditer(_GROUPED_CARD_PATTERN, text, re.ASCII):
        separators = re.compile(_CARD_SEPARATOR_PATTERN).finditer(text, *card.span())
        yield from ((*separator.span(), "-") for separator in separators)


def _source_span(shifts: list[_OffsetShift], offset: int) -> tuple[int, int]:
    """Map the character at ``offset`` to its span before ``shifts`` were applied."""
    index = bisect_right(shifts, offset, key=lambda shift: shift.start)
    shift = shifts[index - 1] if index else _OffsetShift(0, 0, 0, 0)
    if offset < shift.end:
        return shift.old_start, shift.old_end
    old_offset = shift.old_end + offset - shift.end
    return old_offset, old_offset + 1
