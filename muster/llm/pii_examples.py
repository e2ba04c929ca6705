"""Synthetic PII training data for corpora without annotations. All words and numbers are generated.

Because the words are random, a model can only learn token shapes, the cue phrases that introduce
PII, and how consistently repeated mentions share a label. These signals generalize to any corpus.
"""

from random import Random
from string import ascii_letters, ascii_uppercase, digits

from muster.llm.pii_patterns import (
    CUES,
    STRONG_CUES,
    FULL_NAME_CUES,
    FUNCTION_WORDS,
    WEAK_CUES,
    passes_luhn,
)

# A phrase is a list of (text, kind) segments, where kind is None for non-PII text.
_Phrase = list[tuple[str, str | None]]

_PUNCTUATION = (
    ", ",
    ". ",
    "\n",
    ".\n",
    "; ",
    ": ",
    " (",
    ") ",
    ' "',
    '" ',
    " - ",
    "! ",
    " | ",
)
_SEPARATORS = (" ",) * 8 + _PUNCTUATION

# Code point ranges from the caseless Hebrew, Arabic, Devanagari and Han scripts.
_CASELESS_ALPHABETS = [
    "".join(map(chr, range(start, start + 20)))
    for start in (0x5D0, 0x627, 0x92F, 0x4E00)
]


def generate_synthetic_examples(count: int = 400, seed: int = 0) -> list[dict]:
    """Generate rows of ``text`` and ``spans``, where each span has ``kind``, ``start`` and ``end``."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator(Random):
    def example(self) -> dict:
        pii_generators = (
            self._person,
            self._mailbox,
            self._phone,
            self._card,
            self._secret,
        )
        negative_generators = (
            self._place,
            self._common_word,
            self._figure,
            self._figure,
        )
        generators = [
            *self.choices(pii_generators, k=self.randint(1, 3)),
            *self.choices(negative_generators, k=4),
        ]
        generators += [self.choice([self._plain_person, self._plain_full_name])]
        generators += [self.choice([self._plain_secret, self._caseless_person])]
        generators += [
            self.choice([self._cued_word, self._function_word, self._caseless_words])
        ]
        phrases = [phrase for generate in generators for phrase in generate()]
        self.shuffle(phrases)
        text, spans = "", []
        for phrase in phrases:
            for segment, kind in [
                (self._filler(), None),
                *phrase,
                (self.choice(_SEPARATORS), None),
            ]:
                if kind:
                    spans.append(
                        {
                            "kind": kind,
                            "start": len(text),
                            "end": len(text) + len(segment),
                        }
                    )
                text += segment
            # An unrelated capitalised word can follow any phrase that does not end in a name.
            if phrase[-1][1] != "name" and self.random() < 0.3:
                text += f"{self._word().title()} "
        return {"text": text + self._word(), "spans": spans}

    def _person(self) -> list[_Phrase]:
        first = self._word().title()
        last = self._word().title()
        name = self.choice(
            [first, f"{first} {last}", f"{first} {last}", f"{first}-{last}"]
        )
        variants = [
            name,
            name.upper(),
            *name.split(),
            name.lower(),
            self.choice(name.lower().split()),
        ]
        mentions = self.choices(variants, k=self._repeats())
        return [
            self._announced("name", name),
            *([(mention, "name")] for mention in mentions),
        ]

    def _plain_person(self) -> list[_Phrase]:
        name = self.choice(
            [self._word(), self._word(), f"{self._word()}-{self._word()}"]
        )
        mentions = self.choices([name, name, name.title()], k=self._repeats())
        cued_phrase = self._announced("name", name, STRONG_CUES)
        cued_phrase += [(",", None)] * (cued_phrase[0][0].lower() in FULL_NAME_CUES)
        return [cued_phrase, *([(mention, "name")] for mention in mentions)]

    def _plain_full_name(self) -> list[_Phrase]:
        generate_word = self.choice([self._word, self._word, self._caseless_word])
        name = f"{generate_word()} {generate_word()}"
        mentions = self.choices([name, name.title(), *name.split()], k=self._repeats())
        cued_phrase = self._announced("name", name, {"name": FULL_NAME_CUES})
        return [cued_phrase, *([(mention, "name")] for mention in mentions)]

    def _caseless_person(self) -> list[_Phrase]:
        name = self._caseless_word()
        return [self._announced("name", name), *[[(name, "name")]] * self._repeats()]

    def _mailbox(self) -> list[_Phrase]:
        parts = [self._word() for _ in range(self.randint(1, 2))]
        names = [" ".join(parts).title(), *(part.title() for part in parts)]
        mentions = self.choices(names, k=self._repeats())
        return [
            self._address(".".join(parts)),
            *([(mention, "name")] for mention in mentions),
        ]

    def _phone(self) -> list[_Phrase]:
        number = self.choice("- .").join([self._digits(3), self._digits(4)])
        area_code = self._digits(3)
        if self.random() < 0.5:
            first_mention = [(f"+{self._digits(1)} ({area_code}) {number}", "phone")]
        else:
            number = self.choice(
                [
                    number,
                    f"{area_code}-{number}",
                    f"{area_code} {number}",
                    self._digits(10),
                ]
            )
            first_mention = self._announced("phone", number)
        return [first_mention, *[[(number, "phone")]] * self.randint(0, 2)]

    def _card(self) -> list[_Phrase]:
        number = self._number(self.randint(14, 19), valid=True)
        grouped = self._number(16, valid=True)
        grouped = self.choice(" -").join(grouped[i : i + 4] for i in range(0, 16, 4))
        unrelated_digits = f"{self._digits(self.randint(6, 13))} "
        return self.choice(
            [
                [[(grouped, "card")], [(grouped[-4:], "card")]],
                [
                    [
                        (
                            self.choice(
                                [unrelated_digits, f"{self._number(16, False)} "]
                            ),
                            None,
                        ),
                        (number, "card"),
                    ]
                ],
                [[(number, "card"), (f" {self._number(16, valid=False)}", None)]],
                [self._announced("card", self._number(16, valid=False))],
            ]
        )

    def _secret(self) -> list[_Phrase]:
        if self.random() < 0.3:
            # AWS access key ids start with "AKIA".
            alphabet = self.choice([ascii_uppercase, ascii_uppercase + "234567"])
            return [[("AKIA" + self._string(alphabet, 16), "secret")]]
        value = self.choice(
            [self._code(), self._code(), self._word() + self._digits(2)]
        )
        return [
            self._announced("secret", value),
            *[[(value, "secret")]] * self.randint(0, 2),
        ]

    def _plain_secret(self) -> list[_Phrase]:
        value = self.choice("-_").join(
            self._word() for _ in range(self.choice([1, 1, 2, 3]))
        )
        repeats = [[(value, "secret")]] * self.randint(0, 2)
        return [self._announced("secret", value, STRONG_CUES), *repeats]

    def _cued_word(self) -> list[_Phrase]:
        cue = self.choice(WEAK_CUES[self.choice([*WEAK_CUES, "name"])])
        word = self._word()
        return [[(cue + word, None)], *[[(word, None)]] * self._repeats()]

    def _function_word(self) -> list[_Phrase]:
        cue = self.choice(CUES[self.choice(list(STRONG_CUES))])
        return [[(cue + self.choice(FUNCTION_WORDS), None)]]

    def _caseless_words(self) -> list[_Phrase]:
        cue = self.choice([": ", ": ", self.choice(CUES["card"] + CUES["phone"])])
        return [[(f"{self._caseless_word()} {cue}{self._caseless_word()}", None)]]

    def _place(self) -> list[_Phrase]:
        place = self.choice("  -").join(self._word() for _ in range(self.randint(1, 3)))
        place = self.choice([place, place, place.replace(" ", "") * 2])
        return [[(self.choice([place.title(), place.upper()]), None)]] * (
            1 + self._repeats()
        )

    def _common_word(self) -> list[_Phrase]:
        word = self._word()
        email_phrases = [self._address(word)] * (self.random() < 0.3)
        return [
            *email_phrases,
            [(word, None)],
            *[[(word.title(), None)]] * (1 + self._repeats()),
        ]

    def _figure(self) -> list[_Phrase]:
        date = f"{self.randint(1900, 2099)}-{self.randint(1, 12):02}-{self.randint(1, 28):02}"
        amount = f"{self._digits(self.randint(1, 4))}.{self._digits(2)}"
        numbers = self._digits(self.randint(1, 13)), self._number(
            self.randint(14, 19), valid=False
        )
        value = self.choice([date, amount, self._code(), *numbers, *numbers])
        ip_address = ".".join(str(self.randint(0, 255)) for _ in range(4))
        adjacent_pii = self.choice(
            [[]] * 6 + [[(ip_address, "ip")], self._address(self._word())]
        )
        prefix = [*adjacent_pii, (" ", None)] if adjacent_pii else []
        return [[*prefix, (value, None)], *[[(value, None)]] * self.randint(0, 2)]

    def _announced(
        self, kind: str, value: str, cues: dict[str, list[str]] = CUES
    ) -> _Phrase:
        cue = self.choice(cues[kind])
        return [(self.choice([cue, cue.capitalize()]), None), (value, kind)]

    def _address(self, local_part: str) -> _Phrase:
        return [
            (
                f"{local_part}{self.choice(['', '.' + self._digits(2)])}@{self._word()}.example",
                "email",
            )
        ]

    def _filler(self) -> str:
        return "".join(
            self._word() + self.choice(_SEPARATORS) for _ in range(self.randint(1, 2))
        )

    def _repeats(self) -> int:
        return self.choice([0, 0, 1, 1, 1, 2, 3, 8])

    def _word(self) -> str:
        syllables = (
            self.choice("bcdfghklmnprstvz") + self.choice("aeiou") for _ in range(6)
        )
        return "".join(syllables)[: self.randint(3, 12)]

    def _caseless_word(self) -> str:
        return self._string(self.choice(_CASELESS_ALPHABETS), self.randint(2, 8))

    def _code(self) -> str:
        alphabet = self.choice(
            [digits + "abcdef", ascii_letters + digits, ascii_uppercase + digits]
        )
        return self._string(alphabet, self.choice([8, 12, 16, 20, 24, 32, 40, 64]))

    def _number(self, length: int, valid: bool) -> str:
        prefix = self._digits(length - 1)
        return self.choice(
            [prefix + digit for digit in digits if passes_luhn(prefix + digit) == valid]
        )

    def _digits(self, length: int) -> str:
        return self._string(digits, length)

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
