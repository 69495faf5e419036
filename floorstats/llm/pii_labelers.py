"""Noisy labeling functions and feature extraction for candidate PII spans."""

import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

from floorstats.llm.pii_candidates import extract_digits
from floorstats.llm.spans import Span

YES, ABSTAIN, NO = 1, 0, -1

FEATURE_SPACE = 1 << 16

_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_WORDS = 4
_CONTEXT_CHARACTERS = 48


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given and family names, email providers, street types, card issuer prefixes,
# and words that refer to institutions, places or shared mailboxes rather than people.
GIVEN_NAMES = _word_set("""
    ahmed alice ana andrea anna antonio barbara camille carlos carmen charles daniel david elena
    elizabeth emily emma fatima françois hans isabel james jane javier jean jennifer john jorge josé
    joseph juan julia karen klaus laura linda louis lucas luis manuel maria maría marie mark mary
    michael mohammed nicolas olivia patricia paul pedro peter petra pierre priya richard robert
    sabine sarah sofia sophie stefan susan thomas ursula wei william wolfgang""")
FAMILY_NAMES = _word_set("""
    anderson becker bernard brown chen davis dubois dupont durand fernández fischer garcia garcía
    gonzález johnson jones khan kim lee lópez martin martínez meyer miller moreau müller nguyen
    patel pérez rodríguez sánchez schmidt schneider singh smith taylor wagner wang weber williams
    wilson""")
MAIL_PROVIDERS = _word_set("aol gmail gmx hotmail icloud mail outlook proton yahoo")
STREET_KINDS = _word_set(
    "ave avenue blvd boulevard court drive lane place rd road st street way"
)
ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
NON_PERSON_WORDS = _word_set(
    """
    airport bank center centre city college company corp county foundation group hospital hotel inc
    institute license ltd museum noreply park public river school software states university"""
)

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII value.
CUES = {
    "email": _word_set("contact correo courriel email mail reach write"),
    "ip": _word_set("address client connected host ip logged login"),
    "card": _word_set(
        "amex card carte credit debit karte mastercard paid tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "ssn": _word_set("security social ssn taxpayer"),
    "birthdate": _word_set("birth birthday born dob geboren nacida nacido né née"),
    "address": _word_set("address deliver home lives living resides ship"),
    "name": _word_set(
        "contact dear dr frau herr mme mr mrs ms name named patient prof señor señora"
    ),
}
COUNTER_CUES = _word_set("""
    build chapter firmware invoice isbn item model order part published release released section
    serial sku tracking updated version""")

# Typical formats of real values, by PII kind.
USUAL_LAYOUTS = {
    "email": re.compile(r".+(\.|dot\W*)[A-Za-z]{2,}"),
    "ip": re.compile(r"[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}"),
    "card": re.compile(
        r"[0-9]{4}([ -]?)([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "phone": re.compile(r"[+(].*|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}


class Mention(NamedTuple):
    """A candidate span with its words and surrounding context words, all lowercased."""

    span: Span
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def build_mention(text: str, span: Span) -> Mention:
    def tokenize(start: int, end: int) -> list[str]:
        return _WORD.findall(text[max(start, 0) : end].lower())

    before = tokenize(span.start - _CONTEXT_CHARACTERS, span.start)[-_CONTEXT_WORDS:]
    after = tokenize(span.end, span.end + _CONTEXT_CHARACTERS)[:_CONTEXT_WORDS]
    return Mention(
        span, text[span.start : span.end], tokenize(span.start, span.end), before, after
    )


def passes_check(mention: Mention) -> int:
    if mention.span.base:
        return YES
    return NO if mention.span.kind in ("ip", "card") else ABSTAIN


def has_usual_layout(mention: Mention) -> int:
    if pattern := USUAL_LAYOUTS.get(mention.span.kind):
        return YES if pattern.fullmatch(mention.value) else NO
    return ABSTAIN


def is_filler(mention: Mention) -> int:
    parts = (
        mention.words if mention.span.kind == "name" else extract_digits(mention.value)
    )
    is_uniform = mention.span.kind not in ("email", "address") and len(set(parts)) == 1
    return NO if is_uniform else ABSTAIN


def is_listed(mention: Mention) -> int:
    match mention.span.kind:
        case "name":
            in_gazetteer = (
                mention.words[0] in GIVEN_NAMES or mention.words[-1] in FAMILY_NAMES
            )
        case "address":
            in_gazetteer = not STREET_KINDS.isdisjoint(mention.words)
        case "card":
            in_gazetteer = mention.value.startswith(ISSUER_PREFIXES)
        case "email" if not MAIL_PROVIDERS.isdisjoint(mention.words):
            in_gazetteer = True
        case _:
            return ABSTAIN
    return YES if in_gazetteer else NO


def has_full_name(mention: Mention) -> int:
    words = set(mention.words)
    return YES if words & GIVEN_NAMES and words & FAMILY_NAMES else ABSTAIN


def is_impersonal(mention: Mention) -> int:
    return (
        ABSTAIN
        if NON_PERSON_WORDS.isdisjoint(mention.words + mention.after[:1])
        else NO
    )


def follows_cue(mention: Mention) -> int:
    if CUES[mention.span.kind].isdisjoint(mention.before):
        return NO if mention.span.kind == "birthdate" else ABSTAIN
    return YES


def follows_counter_cue(mention: Mention) -> int:
    return ABSTAIN if COUNTER_CUES.isdisjoint(mention.before) else NO


REGEX_LABELERS = (passes_check, has_usual_layout, is_filler)
GAZETTEER_LABELERS = (is_listed, has_full_name, is_impersonal)
CONTEXT_LABELERS = (follows_cue, follows_counter_cue)
LABELERS: tuple[Callable[[Mention], int], ...] = (
    *REGEX_LABELERS,
    *GAZETTEER_LABELERS,
    *CONTEXT_LABELERS,
)


def votes(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS]


def features(mention: Mention) -> list[int]:
    """Return hashed feature indices for the candidate's kind, shape, words and context words."""
    shape = re.sub("[0-9]", "9", _WORD.sub("a", mention.value))
    feature_names = [
        "",
        f"shape {shape}",
        *(f"word {word}" for word in mention.words),
        *(f"before {word}" for word in mention.before),
        *(f"after {word}" for word in mention.after),
    ]
    return [
        zlib.crc32(f"{mention.span.kind} {name}".encode()) % FEATURE_SPACE
        for name in feature_names
    ]
