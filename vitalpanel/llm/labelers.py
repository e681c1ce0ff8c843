"""Candidate PII span detection and the weak-supervision labeling functions that vote on spans."""

import ipaddress
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

FOR, AGAINST, ABSTAIN = 1, -1, 0
CONTEXT_CHARS = 48
CONTEXT_WORDS = 4


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


def extract_digits(value: str) -> str:
    return regex.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str, shortest: int = 16) -> bool:
    digits = extract_digits(value)
    return shortest <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


class EntityType(NamedTuple):
    """Detection and validation rules for one PII entity type.

    ``trigger`` is a cheap prefilter pattern that any text with a match must contain. ``layout``
    matches the typical format of true positives, ``listed`` matches spans containing a gazetteer
    entry, and ``cues`` are context words that often precede the entity.
    """

    name: str
    trigger: str
    pattern: str
    cues: frozenset[str]
    is_valid: Callable[[str], bool] | None = None
    layout: str | None = None
    listed: str | None = None


# Cue words and gazetteers, in English, German, French and Spanish.
MAIL_CUES = _to_word_set(
    "contact correo courriel email kontakt mail mailto reach write"
)
HOST_CUES = _to_word_set("addr client host ip ipv login server")
CARD_CUES = _to_word_set(
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
PHONE_CUES = _to_word_set(
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)
ACCOUNT_CUES = _to_word_set("account bank compte cuenta iban konto transfer")
IDENTITY_CUES = _to_word_set("security social ssn taxpayer")
BIRTH_CUES = _to_word_set(
    "birth birthday born dob geboren nacida nacido nacimiento naissance née"
)
ADDRESS_CUES = _to_word_set(
    "address adresse dirección habite live lives resides ship wohnt"
)
NAME_CUES = _to_word_set(
    "dear dr frau herr madame mme monsieur mr mrs ms name patient señor señora signed sincerely"
)
NEGATIVE_CUES_BEFORE = _to_word_set(
    "build invoice isbn order part release revision serial sku ticket version"
)
NEGATIVE_CUES_AFTER = _to_word_set(
    "airport bytes corp eur gmbh hotel inc kg km ltd museum university usd"
)
GIVEN_NAMES = _to_word_set(
    """alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david
    elena elizabeth emily emma françois hans isabel jacques james jane javier jean jennifer jessica
    john josé joseph juan julia jürgen karen klaus laura linda lucía luis manuel maria marie mark
    mary maría michael michel monika nicolas olivia patricia paul peter philippe pierre richard
    robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
)
SURNAMES = (
    "Anderson|Becker|Bernard|Brown|Davis|Doe|Dubois|Dupont|Durand|Fernández|Fischer|Garc[ií]a|"
    "González|Hoffmann|Johnson|Jones|Lee|Leroy|López|Martin|Martínez|Meyer|Miller|Moore|Moreau|"
    "Müller|Petit|Pérez|Rodríguez|Schmidt|Schneider|Smith|Sánchez|Taylor|Wagner|Weber|Williams|"
    "Wilson"
)
STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Way"
)
TOP_LEVEL_DOMAINS = r"(?i)\b(?:com|de|edu|es|eu|fr|gov|info|io|net|org|uk)$"
CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[0467]|6011|65)"
CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
IBAN_COUNTRIES = "^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"

DIGIT = "[0-9]"
_AT = r" ?[\[({](?i:at)[\])}] ?"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

# Valid matches of these types are PII regardless of the votes. After a failed match, (*SKIP)
# resumes past the consumed run, where every later start would also fail, keeping matching linear.
BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        MAIL_CUES,
        layout=r"^[^@]{1,64}@.*\.[A-Za-z]{2,}$",
        listed=TOP_LEVEL_DOMAINS,
    ),
    EntityType(
        "ip",
        DIGIT,
        r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        HOST_CUES,
        _is_ipv4,
        layout=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
    ),
    EntityType(
        "card",
        DIGIT,
        "[0-9](?:[ -]?[0-9])++",
        CARD_CUES,
        _is_card,
        layout=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=CARD_ISSUERS,
    ),
    EntityType(
        "phone",
        DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        PHONE_CUES,
        lambda value: 8 <= len(extract_digits(value)) <= 15,
        layout=r"^\+[1-9][0-9]{0,2} ?(?:\([0-9]+\))?(?:[ .-]?[0-9]++)+$",
        listed=CALLING_CODES,
    ),
)
LEARNED_ENTITY_TYPES = (
    EntityType(
        "spelled_email",
        r"(?i)[\[({]at[\])}]",
        rf"[A-Za-z0-9._%+-]++(*SKIP){_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+",
        MAIL_CUES,
        layout=f"{_AT}.*{_DOT}[A-Za-z]{{2,}}$",
        listed=TOP_LEVEL_DOMAINS,
    ),
    EntityType(
        "ipv6",
        DIGIT,
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        HOST_CUES,
        _is_ipv6,
        layout="^[23][0-9A-Fa-f]{3}:",
    ),
    EntityType(
        "other_card",
        DIGIT,
        r"\b[0-9]{4}(?:[0-9]{9,12}|([ -])(?:[0-9]{6}\1[0-9]{4,5}|[0-9]{4}\1[0-9]{4}\1[0-9]{4}))\b",
        CARD_CUES,
        lambda value: _is_card(value, 13) and bool(regex.match(CARD_ISSUERS, value)),
    ),
    EntityType(
        "local_phone",
        DIGIT,
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        PHONE_CUES,
        layout=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
    ),
    EntityType(
        "iban",
        DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ACCOUNT_CUES,
        _is_iban,
        listed=IBAN_COUNTRIES,
    ),
    EntityType(
        "national_id",
        DIGIT,
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        IDENTITY_CUES,
        layout="^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    EntityType(
        "birth_date",
        DIGIT,
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        BIRTH_CUES,
    ),
    EntityType(
        "address",
        DIGIT,
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b",
        ADDRESS_CUES,
        listed=f" (?:{STREET_TYPES})$",
    ),
    EntityType(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        # Match overlapping pairs of capitalised words, so "Dear Jane Doe" also yields "Jane Doe".
        rf"\b(?=(?P<span>{_CAPITALISED} {_CAPITALISED}\b))\p{{Lu}}",
        NAME_CUES,
        listed=f" (?:{SURNAMES})$",
    ),
)
ENTITY_TYPES = BASE_ENTITY_TYPES + LEARNED_ENTITY_TYPES
_PATTERNS = {kind.name: regex.compile(kind.pattern) for kind in ENTITY_TYPES}
_WORD = regex.compile(r"\p{L}+")


class Candidate:
    """A span matched by an entity type's pattern, with its context words."""

    def __init__(self, kind: EntityType, text: str, start: int, end: int) -> None:
        self.kind = kind
        self.start = start
        self.end = end
        self.value = text[start:end]
        self._text = text

    @cached_property
    def before(self) -> list[str]:
        context = self._text[max(self.start - CONTEXT_CHARS, 0) : self.start]
        return _WORD.findall(context.lower())[-CONTEXT_WORDS:]

    @cached_property
    def after(self) -> list[str]:
        return _WORD.findall(self._text[self.end : self.end + CONTEXT_CHARS].lower())[
            :1
        ]

    @cached_property
    def votes(self) -> tuple[int, ...]:
        return tuple(labeler(self) for labeler in LABELERS)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the row index, text and candidates for each text that matches a trigger pattern.

    Candidates are ordered by entity type, then start offset. For base entity types, only valid
    matches are included.
    """
    trigger_masks = {
        trigger: pc.match_substring_regex(texts, trigger).to_numpy(zero_copy_only=False)
        for trigger in {kind.trigger for kind in ENTITY_TYPES}
    }
    for row in np.flatnonzero(np.any(list(trigger_masks.values()), axis=0)).tolist():
        text = texts[row].as_py()
        candidates = [
            Candidate(kind, text, *match.span(match.re.groupindex.get("span", 0)))
            for kind in ENTITY_TYPES
            if trigger_masks[kind.trigger][row]
            for match in _PATTERNS[kind.name].finditer(text)
            if kind in LEARNED_ENTITY_TYPES
            or kind.is_valid is None
            or kind.is_valid(match[0])
        ]
        yield row, text, candidates


def regex_layout(span: Candidate) -> int:
    return (
        FOR
        if span.kind.layout and regex.search(span.kind.layout, span.value)
        else ABSTAIN
    )


def regex_validity(span: Candidate) -> int:
    if span.kind.is_valid is None:
        return ABSTAIN
    return FOR if span.kind.is_valid(span.value) else AGAINST


def regex_filler(span: Candidate) -> int:
    """Vote against a single repeated digit or word, and against numbers too short to be PII."""
    filler_pattern = r"\W*([0-9])(?:\W*\1)++|(\p{L}+) \2|(?:\W*[0-9]){1,6}"
    is_filler = span.kind in LEARNED_ENTITY_TYPES and regex.fullmatch(
        filler_pattern, span.value
    )
    return AGAINST if is_filler else ABSTAIN


def gazetteer_part(span: Candidate) -> int:
    return (
        FOR
        if span.kind.listed and regex.search(span.kind.listed, span.value)
        else ABSTAIN
    )


def gazetteer_given_name(span: Candidate) -> int:
    if span.kind.name != "name":
        return ABSTAIN
    return FOR if span.value.split()[0].lower() in GIVEN_NAMES else AGAINST


def context_cue(span: Candidate) -> int:
    return ABSTAIN if span.kind.cues.isdisjoint(span.before) else FOR


def context_denial(span: Candidate) -> int:
    negative_cues = NEGATIVE_CUES_BEFORE.intersection(
        span.before[-2:]
    ) | NEGATIVE_CUES_AFTER.intersection(span.after)
    return AGAINST if negative_cues else ABSTAIN


LABELERS = (
    regex_layout,
    regex_validity,
    regex_filler,
    gazetteer_part,
    gazetteer_given_name,
    context_cue,
    context_denial,
)
