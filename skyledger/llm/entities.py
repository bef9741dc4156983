"""Detect personally identifiable information (PII) in text using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from skyledger.llm.columns import let
from skyledger.llm.names import SCRIPTS, TITLES

GIVEN_NAMES = {
    gender: [
        name for script in SCRIPTS.values() for name in getattr(script, gender).split()
    ]
    for gender in ("female", "male")
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_NAME_PATTERN = r"(?:O'|Mc)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_TITLE_PATTERN = rf"(?:{'|'.join(' '.join(TITLES.values()).split())})\.? "
_GIVEN_NAME_PATTERN = rf"(?:{'|'.join(GIVEN_NAMES['female'] + GIVEN_NAMES['male'])}) "
_PERSON_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{_TITLE_PATTERN}){{1,3}}(?:{_NAME_PATTERN} )?|(?:{_GIVEN_NAME_PATTERN}){{1,2}}){_NAME_PATTERN}"

# Access key prefixes used by common services.
SECRET_PREFIX_PATTERN = r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk-|[sr]k_live_|xox[abp]-)"
# Entities that can be detected by format alone, in order of precedence.
PATTERNS_BY_KIND = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}})",
    "card": r"\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+(?:\d[ .()-]{0,2}){8,12}\d",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2}(?: ?\d[A-Z\d]{0,3}){0,5}",
    "secret": rf"{SECRET_PREFIX_PATTERN}(?=[\w-]{{0,255}}[A-Z\d])[\w-]{{16,255}}+",
}
# Secrets detected by the name they are assigned to, such as "password=...".
_ASSIGNED_SECRET_PATTERN = r"(?=[\w+/-]{16})(?<=(?i:token|secret|password|key)[\"']?[ ]?[=:][ ]?[\"']?)(?=[\w+/-]{0,255}\d)[\w+/-]{16,}+"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# A plain lowercase word cannot start an entity, so reject it early to avoid trying every pattern on it.
_PREFILTER_PATTERN = rf"(?=\S){_START}(?!\p{{Ll}}++[,.]?\s)"
ENTITY_PATTERN = rf"{_PREFILTER_PATTERN}(?:{'|'.join([*PATTERNS_BY_KIND.values(), _ASSIGNED_SECRET_PATTERN, _PERSON_PATTERN])}){_END}"


def split_at_entities(text: Column) -> Column:
    """Split ``text`` into an array of ``lead``, ``surface``, ``kind`` and ``gender`` structs, or null if it has no entities.

    Concatenating each ``lead`` (the preceding text) and ``surface`` (the entity) restores the text; the last element has
    only a lead. ``kind`` is a key of ``PATTERNS_BY_KIND``, 'given_name' or 'family_name'. A person is detected by a
    title or a known given name, and each part of that name is then also matched on its own within the same text.
    """

    def split_text(mentions: Column) -> Column:
        people = transform(
            F.filter(array_distinct(mentions), _is_person), _split_person_name
        )
        return when(
            size(mentions) > 0,
            let(
                array_distinct(flatten(people)),
                lambda names: _split_into_parts(text, names),
            ),
        )

    return let(regexp_extract_all(text, lit(ENTITY_PATTERN), 0), split_text)


def select_case(key: Column, cases: Mapping[str, Column | str]) -> Column:
    """Build a CASE WHEN expression that returns the value in ``cases`` for ``key``, or null if none matches."""
    return reduce(
        lambda acc, case: acc.when(key == case[0], case[1]),
        cases.items(),
        when(lit(False), None),
    )


def _split_into_parts(text: Column, names: Column) -> Column:
    pattern_with_names = concat(
        lit(f"{ENTITY_PATTERN}|{_START}(?:"),
        array_join(names["surface"], "|"),
        lit(f"){_END}"),
    )
    pattern = when(size(names) > 0, pattern_with_names).otherwise(ENTITY_PATTERN)

    def build_parts(lead: Column, mention: Column) -> Column:
        kind = coalesce(
            *(
                when(mention.rlike(f"^(?:{regex})$"), name)
                for name, regex in PATTERNS_BY_KIND.items()
            )
        )
        known_name = get(F.filter(names, lambda name: name["surface"] == mention), 0)
        default_part = _make_part(
            mention, when(mention.isNotNull(), coalesce(kind, lit("secret")))
        )
        entities = when(_is_person(mention), _split_person_name(mention)).otherwise(
            array(coalesce(known_name, default_part))
        )
        first_lead = concat_ws("", lead, _extract_titles(mention))
        return transform(
            entities,
            lambda part, index: part.withField(
                "lead", when(index > 0, " ").otherwise(first_lead)
            ),
        )

    return flatten(
        zip_with(
            split(text, pattern), regexp_extract_all(text, pattern, 0), build_parts
        )
    )


def _make_part(surface: Column, kind: Column, gender: Column | None = None) -> Column:
    gender = lit(None).cast("string") if gender is None else gender
    return struct(surface.alias("surface"), kind.alias("kind"), gender.alias("gender"))


def _is_person(mention: Column) -> Column:
    return mention.rlike(f"^{_PERSON_PATTERN}$")


def _extract_titles(mention: Column) -> Column:
    return regexp_extract(mention, f"^(?:{_TITLE_PATTERN})*", 0)


def _split_person_name(person: Column) -> Column:
    words = split(substr(person, length(_extract_titles(person)) + 1), " ")
    gender = coalesce(
        *(
            when(words[0].rlike(f"^(?:{'|'.join(names)})$"), gender)
            for gender, names in GIVEN_NAMES.items()
        ),
        *(
            when(person.rlike(rf"^(?:{TITLES[gender].replace(' ', '|')})\.? "), gender)
            for gender in GIVEN_NAMES
        ),
    )

    def build_name_part(word: Column, index: Column) -> Column:
        return _make_part(
            word,
            when(index < size(words) - 1, "given_name").otherwise("family_name"),
            gender,
        )

    return transform(words, build_name_part)
