"""Detect PII mentions in a single text: rule matches, and candidate spans with their context."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

_CONTEXT_CHARACTERS = 48

# A word of any length with a digit or an @, or several groups of digits, as in "(030) 555 0199".
_CANDIDATE = re.compile(
    r"""(?<![\w@.%+/-]) (?= \(? (?: [^\W0-9]++ | [.%+/-] )*+ [0-9@] )
    [+(]? \w [\w@.%+/-]*+ (?: (?<=[0-9]) (?: \)\x20? | \x20\(? ) [0-9] [\w@.%+/-]*+ )*+""",
    re.VERBOSE,
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+|\d+|[:=#]")


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


class _DetectionRule:
    """Finds the leftmost, non-overlapping regex matches that also pass a validator.

    A match that fails at the start of a ``run`` of characters would also fail later in that run.
    Skipping those positions keeps the search linear on very long runs.
    """

    def __init__(
        self, required_substring: str, pattern: str, validator=bool, run: str = ""
    ) -> None:
        self._sign = required_substring
        self._check = validator
        self._here = re.compile(pattern).match
        self._further = re.compile(f"(?<!{run}){pattern}" if run else pattern).search

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        end = 0 if self._sign in text else len(text)
        while match := self._here(text, end) or self._further(text, end):
            end = match.end()
            if self._check(match[0]):
                yield match.span()


DETECTION_RULES = {
    "email": _DetectionRule(
        "@",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        run="[A-Za-z0-9._%+-]",
    ),
    "ip": _DetectionRule(".", r"[0-9]++(?:\.[0-9]++){3}", _is_ip, run="[0-9]"),
    "card": _DetectionRule("", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": _DetectionRule("+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}

SECRET_KIND = "secret"

# API keys with published vendor prefixes, JWTs, and long values assigned to a credential-like name.
# Matches without a digit are treated as placeholders.
_SECRET_PATTERN = re.compile(
    r"""(?<![\w-]) (
        (?: AKIA | ASIA ) [A-Z0-9]{16} \b
      | (?: gh[opsu]_ | xox[abp]- | [rs]k_live_ | AIza ) [\w-]{20,}+
      | eyJ [\w-]++ \. eyJ [\w-]++ \. [\w-]++ )
    | (?i: secret | token | passw(?:or)?d | (?: api | access | private ) [_-]? key )
        ["']? \x20* [:=] \x20* ["']?
        ( (?= [0-9_+/-]*+ [A-Za-z] ) [\w+/-]{20,}+ =* )""",
    re.VERBOSE | re.ASCII,
)


class Mention(NamedTuple):
    """A span in code points. ``kind`` names the matching rule, or is None for a candidate."""

    kind: str | None
    start: int
    end: int
    instance: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return all rule matches, plus the identifier-like candidates that do not overlap them."""
    rule_matches = [
        (*span, kind)
        for kind, rule in DETECTION_RULES.items()
        for span in rule.spans(text)
    ]
    secret_spans = (
        match.span(match.lastindex) for match in _SECRET_PATTERN.finditer(text)
    )
    rule_matches += [
        (start, end, SECRET_KIND)
        for start, end in secret_spans
        if _extract_digits(text[start:end])
    ]
    rule_matches.sort()
    starts = [start for start, _, _ in rule_matches]
    max_ends = [0, *accumulate((end for _, end, _ in rule_matches), max)]
    candidates = []
    for match in _CANDIDATE.finditer(text):
        value = match[0].rstrip("@.%+/-")
        start = match.start() + (value[0] == "(" and ")" not in value)
        end = match.start() + len(value)
        if max_ends[bisect_left(starts, end)] <= start:
            candidates.append((start, end, None))
    return [
        Mention(
            kind,
            start,
            end,
            text[start:end].lower(),
            _context_patterns(text, start, end),
        )
        for start, end, kind in rule_matches + candidates
    ]


def _context_words(context: str) -> list[str]:
    return [
        "0" if word.isdigit() else word
        for word in _CONTEXT_WORD.findall(context.lower())
    ]


def _context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns, such as ``call me at _`` and ``at _ for``."""
    before = text[max(0, start - _CONTEXT_CHARACTERS) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left = _context_words(before)
    right = _context_words(after)
    return [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if n_left <= len(left) and n_right <= len(right)
    ]
