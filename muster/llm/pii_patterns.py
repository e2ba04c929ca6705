"""PII entity types, regex detectors for the structured ones, and context cue phrases."""

from collections.abc import Iterator

import regex

KINDS = ("email", "ip", "card", "phone", "name", "secret")
CARD_LENGTHS = range(14, 20)
PHONE_LENGTHS = range(10, 16)

_LABEL_SEPARATORS = (" ", ": ", ":", ". ", " no. ", " #")
_ASSIGNMENT_SEPARATORS = tuple(
    sign + quote for sign in ("=", " = ", ": ", '": ') for quote in ("", '"', "'")
)


def _build_phrases(words: str, suffixes: tuple[str, ...]) -> list[str]:
    return [word + suffix for word in words.split(", ") for suffix in suffixes]


# Cues that precede a first name and a surname, even if the name is lowercase.
FULL_NAME_CUES = [
    *_build_phrases("her name is, his name is, my name is", (" ",)),
    *_build_phrases("m'appelle, me llamo, mein name ist", (" ",)),
    *_build_phrases("author, name, nom, nombre", (": ",)),
]

# High-confidence cues: the next word is treated as PII even if it is lowercase.
STRONG_CUES = {
    "name": [
        *_build_phrases("dr, mme, mr, mrs, prof, sra", (" ", ". ")),
        *FULL_NAME_CUES,
    ],
    "secret": _build_phrases(
        "api_key, apikey, passwd, password, pwd, secret, secret_key, token",
        _ASSIGNMENT_SEPARATORS,
    ),
}

# Ambiguous cues that also precede ordinary words, as in "hello world" or "5 ms later".
WEAK_CUES = {
    "card": _build_phrases(
        "card, carte, karte, mastercard, tarjeta, visa", _LABEL_SEPARATORS
    ),
    "phone": _build_phrases(
        "call, fax, mobile, phone, tel, telefon, telefono, telephone", _LABEL_SEPARATORS
    ),
    "name": [
        *_build_phrases("ms, sr", (" ", ". ")),
        *_build_phrases(
            "dear, frau, hello, herr, madame, monsieur, senor, senora", (" ",)
        ),
        *_build_phrases("name is, name ist, signed by, written by", (" ",)),
        *_build_phrases("regards, sincerely", (", ", ",\n")),
    ],
    "secret": ["bearer "],
}

# All cues by PII type. Each has up to three words, lowercased and with accents stripped.
CUES = {kind: STRONG_CUES.get(kind, []) + cues for kind, cues in WEAK_CUES.items()}

# Stop words are never names, even after a cue. "Written by The Times" must not redact every "the".
FUNCTION_WORDS = (
    "a all also and are but for from has have in is it not of on or our that the their there this "
    "to was were what which with you your aber auch das dem der die ein eine ist mit nicht und von "
    "avec dans de des est et la le les pas pour que qui un une con del el es las los no por una"
).split()


def passes_luhn(digits: str) -> bool:
    """Return whether a string of ASCII digits ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return len(digits := _digits(match)) in CARD_LENGTHS and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return len(_digits(match)) in PHONE_LENGTHS


# If a match fails from the start of a leading run, it fails from every later position in that run.
# (*SKIP) avoids those retries and keeps the search linear in the length of the run.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}

# Every match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each PII type's valid leftmost non-overlapping matches."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
