"""Candidate patterns and labeling rules for each kind of personal data.

Every pattern is possessive or anchored at the start of a run, so it matches in linear time without growing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_count,
    reverse,
    substr,
    transform,
    when,
)

from tillstone.llm.expressions import extract_matches

NEVER_MATCH = "(?!)"


class PersonalDataKind(NamedTuple):
    """Detection rules for one kind of personal data.

    ``pattern`` finds candidates, and only runs on texts that contain at least one of the characters in ``needs``.
    ``well_formed`` is the strict format validator, which returns null when inconclusive. ``known`` and ``harmless``
    are the positive and negative gazetteers, and ``cues`` are context keywords that precede a true match.
    """

    pattern: str
    needs: str
    well_formed: Callable[[Column], Column]
    cues: str
    known: str = NEVER_MATCH
    harmless: str = NEVER_MATCH


def _full_match_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _digit_count(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


def _is_card(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    luhn_sum = aggregate(
        transform(reverse(extract_matches(value, "[0-9]")), to_luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(_digit_count(value).between(14, 19), luhn_sum % 10 == 0).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(extract_matches(rotated, "[0-9A-Z]"), lit(0), update_mod97) == 1


_DIGITS = "0123456789"
_OCTET = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_TITLE = r"(?:Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.?\x20"

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice|Ana|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|Hans|"
    "Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Lisa|Luis|Manuel|Maria|"
    "María|Marie|Mary|Michael|Michel|Nicolas|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|Stefan|Susan|"
    "Thomas|Ursula|William|Wolfgang"
)

# Context keywords indicating that the following number or code is a non-personal identifier.
COUNTER_CUES = "version|release|build|order|invoice|isbn|serial|tracking|commit|checksum|sha1|sha256|md5|section"

# Well-formed candidates of these kinds are always reported.
BASE_KINDS = ("email", "ip", "card", "phone")

KINDS = {
    "email": PersonalDataKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: value.isNotNull(),
        cues="e-?mail|contact|write to|courriel|correo",
        known=r"(?i)@(?:gmail|outlook|hotmail|yahoo|icloud|proton|gmx|mail[0-9]*)\.",
        harmless=r"(?i)\A(?:no-?reply|info|support|sales|admin|webmaster)@",
    ),
    "ip": PersonalDataKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _DIGITS,
        _full_match_validator(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        cues="ip|address|host|client|login",
        harmless=r"\A(?:0|10|127|192\.168|255)\.",
    ),
    "card": PersonalDataKind(
        r"[0-9](?:[\x20-]?[0-9])++",
        _DIGITS,
        _is_card,
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        known=r"\A(?:4[0-9]|5[1-5]|3[47]|6[05])[0-9]{2}(?:[\x20-][0-9]{4,6}){2,3}\z",
    ),
    "phone": PersonalDataKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: _digit_count(value).between(10, 15),
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        known=r"\A\+(?:1|33|34|39|44|49|52|61|81|86|91)[\x20(.-]",
    ),
    "local_phone": PersonalDataKind(
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}",
        _DIGITS,
        lambda value: when(value.rlike(r"\A\(?[2-9].*[.-]"), True),
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        harmless=r"\A\(?8(?:00|33|44|55|66|77|88)",
    ),
    "account": PersonalDataKind(
        r"[0-9]{8,}+",
        _DIGITS,
        lambda value: when(length(value).between(14, 19), True),
        cues="account|acct|card|passport|konto|compte|cuenta",
        harmless=r"0{6}\z",
    ),
    "iban": PersonalDataKind(
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?",
        _DIGITS,
        _is_iban,
        cues="iban|account|konto|compte|cuenta",
        known=r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    "ssn": PersonalDataKind(
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _DIGITS,
        _full_match_validator("(?!000|666|9)...-(?!00)..-(?!0000)...."),
        cues="ssn|social security|taxpayer",
    ),
    "street": PersonalDataKind(
        r"[0-9]{1,5}(?:\x20\p{Lu}\p{Ll}++){2,4}+",
        _DIGITS,
        lambda value: lit(None).cast("boolean"),
        cues="lives at|address|ship to|resides at",
        known=r"\x20(?:Street|Avenue|Road|Lane|Drive|Boulevard|Court|Terrace)\b",
    ),
    "secret": PersonalDataKind(
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        _DIGITS,
        # A single-case alphanumeric string could equally be a hash digest, so defer to the other labelers.
        lambda value: when(
            value.rlike(r"\A(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9]{32,}+\z"), True
        ),
        cues="token|secret|password|passwd|key|apikey|bearer",
        known=r"\A(?:AKIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)",
        harmless="(?i)x{8}|your[_-]|placeholder",
    ),
    "name": PersonalDataKind(
        rf"(?=\p{{Lu}})(?:{_TITLE}\p{{Lu}}\p{{Ll}}++(?:\x20\p{{Lu}}\p{{Ll}}++)?"
        r"|\p{Lu}\p{Ll}++\x20\p{Lu}\p{Ll}++(?!\x20\p{Lu}\p{Ll})(?<!\x20(?:Mr|Mrs|Ms|Mx|Dr|Prof|Sr|Sra)))",
        " ",
        lambda value: when(value.rlike(rf"\A{_TITLE}"), True),
        cues="name is|name|dear|signed|patient|author|regards",
        known=rf"\A(?:{_TITLE})?(?:{_GIVEN_NAMES})\x20",
        harmless=r"\b(?:University|Street|Avenue|Road|County|Company|License|Foundation|Airport|Hospital|New|San)\b",
    ),
}
