"""Keyed, format-preserving surrogate values, generated with Spark's built-in functions."""

from __future__ import annotations

import hashlib
import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    element_at,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from skyledger.llm.columns import let
from skyledger.llm.entities import SECRET_PREFIX_PATTERN, select_case
from skyledger.llm.names import SCRIPTS, Script

NAME_KINDS = ("given_name", "family_name")
# Entity kinds in which spaces and punctuation are only formatting.
_GROUPED_KINDS = ("card", "ssn", "phone", "iban")
# Capture groups for kinds masked character by character: preserved prefix, masked middle, preserved suffix.
_MASK_PATTERNS = {
    "email": r"()(.*)(\.[^.]+)",
    "ipv6": "()(.*)()",
    "card": r"(\d\d)(.*)()",
    "ssn": "()(.*)()",
    "phone": r"(\+\d\d|)(.*)()",
    "iban": "([A-Z]{2})(.*)()",
    "secret": f"({SECRET_PREFIX_PATTERN}?)(.*)()",
}
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}]"
# Number of collisions after which a format that is running out of values is widened.
_ATTEMPTS_PER_WIDTH = 4
_SHA256_BLOCK_SIZE = 64


def canonicalize(kind: Column, surface: Column) -> Column:
    """Normalize an entity's surface form to the canonical value shared by all of its variants."""
    digits = regexp_replace(
        regexp_replace(surface, r"[^\d+]", ""), r"^\+?1(?=\d{10}$)", ""
    )
    return (
        when(kind == "phone", digits)
        .when(
            kind.isin(*_GROUPED_KINDS),
            regexp_replace(surface, _PUNCTUATION_PATTERN, ""),
        )
        .when(kind.isin("secret", *NAME_KINDS), surface)
        .otherwise(lower(surface))
    )


def match_surface_format(kind: Column, surface: Column, surrogate: Column) -> Column:
    """Apply the letter case or character grouping of the mention ``surface`` to a canonical ``surrogate``."""

    def match_grouping(char: Column, index: Column) -> Column:
        position_from_end = regexp_count(
            substr(surface, index + 1), lit(_ALPHANUMERIC_PATTERN)
        )
        should_replace = char.rlike(_ALPHANUMERIC_PATTERN) & (
            position_from_end <= length(surrogate)
        )
        return when(
            should_replace, substring(surrogate, -position_from_end, 1)
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        return when(
            substring(surface, index + 1, 1).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    return (
        when(kind.isin(*_GROUPED_KINDS), _map_characters(surface, match_grouping))
        .when(kind.isin("secret", *NAME_KINDS), surrogate)
        .otherwise(_map_characters(surrogate, match_case))
    )


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each listed given name to the next one of the same script and gender, in an order derived from ``key``."""
    mapping = {}
    for pool in (
        names.split()
        for script in SCRIPTS.values()
        for names in (script.female, script.male)
    ):
        pool.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        mapping.update(zip(pool, pool[1:] + pool[:1], strict=True))
    return mapping


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the HMAC-SHA256 of ``message`` as a hex string."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest()
        if len(key_bytes) > _SHA256_BLOCK_SIZE
        else key_bytes
    ).ljust(_SHA256_BLOCK_SIZE, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def generate_surrogate(
    kind: Column, original: Column, gender: Column, seed: Column, attempt: int
) -> Column:
    """Generate a surrogate for a canonical ``original``. It is only as unpredictable as ``seed``.

    Preserves the length, the class and script of each character, and the non-identifying parts: top-level domain,
    country code, card network and key prefix. Check digits of card numbers and IBANs are recomputed to be valid.
    """
    extra_width = attempt // _ATTEMPTS_PER_WIDTH
    value = concat(
        repeat(left(original, when(kind == "email", 1).otherwise(0)), extra_width),
        original,
    )
    mask_pattern = select_case(kind, _MASK_PATTERNS)
    prefix, middle, suffix = (
        get(regexp_extract_all(value, mask_pattern, group), 0) for group in (1, 2, 3)
    )

    def apply_kind_overrides(masked: Column) -> Column:
        overrides = {
            "ipv4": _generate_ipv4(original, seed, same_widths=not extra_width),
            "card": _with_luhn_check_digit(masked),
            "iban": _with_iban_check_digits(masked),
            "given_name": _generate_name(
                original, gender, seed, "given_endings", 1 + attempt // 2
            ),
            "family_name": _generate_name(
                original, gender, seed, "family_endings", 2 + attempt // 2
            ),
        }
        return coalesce(select_case(kind, overrides), masked)

    return let(
        concat(prefix, _randomize_characters(middle, seed), suffix),
        apply_kind_overrides,
    )


def _map_characters(text: Column, func: Callable[..., Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _random_int(limit: Column | int, seed: Column, index: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(limit)).cast("int")


def _random_char(alphabet: str, seed: Column, index: Column | int) -> Column:
    return substring(lit(alphabet), _random_int(len(alphabet), seed, index) + 1, 1)


def _dispatch_by_script(text: Column, build: Callable[[Script], Column]) -> Column:
    """Return ``build(script)`` for the script of the first character of ``text``. Unlisted scripts default to Latin."""
    non_latin_cases = (
        when(text.rlike(rf"^\p{{Is{name}}}"), build(SCRIPTS[name]))
        for name in SCRIPTS
        if name != "Latin"
    )
    return coalesce(*non_latin_cases, build(SCRIPTS["Latin"]))


def _randomize_characters(text: Column, seed: Column) -> Column:
    def replace_all(is_hex: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            script_letter = _dispatch_by_script(
                char,
                lambda script: _random_char(
                    script.consonants + script.vowels, seed, index
                ),
            )
            letter = when(is_hex, _random_char("abcdef", seed, index)).otherwise(
                script_letter
            )
            return (
                when(char.rlike(r"\p{N}"), _random_char(string.digits, seed, index))
                .when(char.rlike(r"\p{Lu}"), upper(letter))
                .when(char.rlike(r"\p{L}"), letter)
                .otherwise(char)
            )

        return _map_characters(text, replace_char)

    return let(text.rlike(r"^[\p{XDigit}:]+$"), replace_all)


def _generate_ipv4(original: Column, seed: Column, same_widths: bool) -> Column:
    def generate_octet(digits: Column, index: Column) -> Column:
        if not same_widths:
            return _random_int(256, seed, index)
        low, high = (
            element_at(lit(bounds), length(digits))
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return low + _random_int(high - low, seed, index)

    return array_join(
        transform(split(original, r"\."), generate_octet).cast("array<string>"), "."
    )


def _with_luhn_check_digit(number: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return when(
            index % 2 == 0, translate(digit, "123456789", "246813579")
        ).otherwise(digit)

    payload = left(number, length(number) - 1)
    weighted_digits = _map_characters(reverse(payload), apply_luhn_weight)
    total = aggregate(
        split(weighted_digits, ""), lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    digits = _map_characters(
        concat(account, country, lit("00")), lambda char: conv(char, 36, 10)
    )
    remainder = aggregate(
        split(digits, ""),
        lit(0),
        lambda acc, digit: (10 * acc + digit.cast("int")) % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name(
    original: Column,
    gender: Column,
    seed: Column,
    endings_attr: str,
    num_syllables: int,
) -> Column:
    def build_name(script: Script) -> Column:
        alphabets = [
            script.consonants.upper(),
            *[script.vowels, script.consonants] * num_syllables,
        ]
        letters = (
            _random_char(alphabet, seed, index)
            for index, alphabet in enumerate(alphabets)
        )
        return concat(
            *letters,
            select_case(
                coalesce(gender, lit("unknown")), getattr(script, endings_attr)
            ),
        )

    return _dispatch_by_script(original, build_name)
