"""Synthetic training data for the PII tagger, built by inserting fake entities into text from an unannotated corpus.

Names, secrets and numbers are random, so the tagger can learn only from their shape, their context
and their repetition. Similar values also appear as negative examples, with no cue marking them as PII.
"""

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

from hearthbook.llm.pii_patterns import Span
from hearthbook.llm.pii_tokens import KEY_PREFIXES

# Phrases that introduce each kind of entity, in English, French, German and Spanish.
CUES = {
    "name": (
        *(
            "Mr ",
            "Mr. ",
            "Mrs ",
            "Mrs. ",
            "Ms ",
            "Ms. ",
            "Dr ",
            "Dr. ",
            "Prof. ",
            "Professor ",
            "Dear ",
        ),
        *(
            "my name is ",
            "Name: ",
            "Author: ",
            "Patient: ",
            "Signed: ",
            "Regards, ",
            "Sincerely, ",
        ),
        *("Monsieur ", "Madame ", "Herr ", "Frau ", "Señor ", "Señora "),
    ),
    "secret": (
        *(
            "password=",
            "password: ",
            "password is ",
            "passwd=",
            "pwd=",
            "secret=",
            'token = "',
            "api_key=",
        ),
        *(
            "apikey: ",
            "access_token=",
            "secret_key=",
            "Bearer ",
            "mot de passe: ",
            "Passwort: ",
            "contraseña: ",
        ),
    ),
    "id_number": (
        *(
            "SSN ",
            "SSN: ",
            "passport ",
            "passport number ",
            "account number ",
            "account: ",
            "IBAN ",
            "IBAN: ",
        ),
        *(
            "phone: ",
            "tel. ",
            "tel: ",
            "mobile: ",
            "passeport ",
            "Kontonummer ",
            "pasaporte ",
        ),
    ),
}


class Example(NamedTuple):
    """A training text and its annotated entity spans."""

    text: str
    spans: Sequence[Span]


class _Mention(NamedTuple):
    cue: str
    value: str
    kind: str | None


def generate_synthetic_examples(
    excerpts: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate ``num_examples`` examples from the excerpts, falling back to random text when they run out."""
    rng = random.Random(seed)
    base_texts = [
        *excerpts[:num_examples],
        *(_random_prose(rng) for _ in range(num_examples - len(excerpts))),
    ]
    cues = [(kind, cue) for kind, phrases in CUES.items() for cue in phrases]
    return [
        _insert_mentions(text, _generate_mentions(*cues[i % len(cues)], rng), rng)
        for i, text in enumerate(base_texts)
    ]


def _generate_mentions(kind: str, cue: str, rng: random.Random) -> list[_Mention]:
    value = _random_entity_value(kind, rng)
    mentions = [_Mention(cue, value, kind)]
    for _ in range(rng.choice((0, 0, 1, 2, 8))):
        repeated_value = rng.choice([value, *value.split()])
        mentions.append(
            _Mention(
                "",
                (
                    repeated_value.upper()
                    if kind == "name" and rng.random() < 0.1
                    else repeated_value
                ),
                kind,
            )
        )
    mentions += [_Mention("", _random_entity_value(kind, rng), None)] * rng.choice(
        (1, 1, 2, 3, 9)
    )
    if rng.random() < 0.4 and not cue.rstrip(' "').endswith(("=", ":")):
        mentions.append(_Mention(cue, _word(rng), None))
    if cue.endswith((" is ", " number ")):
        mentions.append(
            _Mention(f"{cue.split()[-1]} ", _random_entity_value(kind, rng), None)
        )
    if rng.random() < 0.1:
        access_key = rng.choice(KEY_PREFIXES) + _random_string(
            string.ascii_uppercase + string.digits, 16, rng
        )
        mentions.append(_Mention("", access_key, "secret"))
    rng.shuffle(mentions)
    return mentions


def _insert_mentions(
    base_text: str, mentions: list[_Mention], rng: random.Random
) -> Example:
    words = base_text.split(" ")
    positions = sorted(rng.choices(range(len(words) + 1), k=len(mentions)))
    text, spans, cursor = "", [], 0
    for position, (cue, value, kind) in zip(positions, mentions):
        text += " ".join([*words[cursor:position], cue])
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice(
            (f" {_word(rng)} ", ", ", f". {_word(rng).title()} ")
        )
        cursor = position
    return Example(text + " ".join(words[cursor:]), spans)


def _random_entity_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        return " ".join(_word(rng).title() for _ in range(rng.choice((1, 2, 2, 3))))
    if kind == "secret":
        alphabet = rng.choice(
            (string.hexdigits[:16], string.ascii_letters + string.digits)
        )
        return _random_string(alphabet, rng.choice((7, 11, 17, 39)), rng) + rng.choice(
            string.digits
        )
    template = rng.choice(
        (
            "999-99-9999",
            "999-999-9999",
            "999999999",
            "X99999999",
            "XY99999999999999999999",
        )
    )
    return "".join(
        rng.choice(string.digits) if char == "9" else char for char in template
    )


def _random_string(alphabet: str, length: int, rng: random.Random) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _word(rng: random.Random) -> str:
    return _random_string(string.ascii_lowercase, rng.randint(3, 9), rng)


def _random_prose(rng: random.Random) -> str:
    """Generate random sentences, or sometimes a headline or list where capitals and repetition do not indicate PII."""
    words = [str(rng.randint(1, 2030)), *(_word(rng) for _ in range(20))]
    if rng.random() < 0.4:
        separator = rng.choice((" ", " ", ", ", "! "))
        apply_case = rng.choice((str.title, str.upper))
        return apply_case(separator.join(rng.choices(words, k=rng.randint(1, 40))))
    return " ".join(
        " ".join(rng.choices(words, k=rng.randint(1, 12))).capitalize() + "."
        for _ in range(4)
    )
