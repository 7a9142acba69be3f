"""Replace PII with deterministic, format-preserving pseudonyms, so that equal values remain linkable.

A value is replaced only if it is valid for its type: card numbers must pass the Luhn check, IBANs the
mod-97 check, dates must exist in the calendar, and so on. Pseudonyms pass the same validation.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    upper,
    when,
    zip_with,
)

from crewbalance.llm.feistel import interleave, let, permute, permute_text
from crewbalance.llm.rows import restore_input_columns, prefix_input_columns

_DIGITS = (string.digits,)
_ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"
_NAME_ALPHABETS = (
    *_DIGITS,
    string.ascii_lowercase,
    string.ascii_uppercase,
    f"{_ACCENTED}ß",
    _ACCENTED.upper(),
)
# The letters a-f get separate alphabets so that hexadecimal tokens stay hexadecimal.
_TOKEN_ALPHABETS = (
    *_DIGITS,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_FIRST_YEAR, _YEARS = 1900, 200
# Fewer than 5% of permuted dates are invalid, so this limit is never reached in practice.
_MAX_DATE_ATTEMPTS = 24

_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = r"[\dA-Fa-f]{1,4}"
_AMERICAN_PHONE = r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1(?:[ .-]?\d{3}){2}[ .-]?\d{4}"
_OTHER_PHONE = r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']?[ \t]*[=:][ \t]*["']?"""
_SECRET_VALUE = r"""(?=[^\s"']{0,64}\d)[\w/+.~@#$%^&*!=-]{7,}[\w=]"""
_SECRET_PREFIX = "AKIA|ASIA|gh[pousr]_"


class PiiType(NamedTuple):
    """A PII type's regex pattern and keyed pseudonym function, which returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, str], Column]


def _pseudonymize_email(value: Column, key: str) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    return _transform_middle_group(
        value, r"()(.*)(\.[^.]+)", lambda name: permute_text(name, _NAME_ALPHABETS, key)
    )


def _pseudonymize_secret(value: Column, key: str) -> Column:
    """Pseudonymize a credential, preserving the setting name or issuer prefix."""
    pattern = f"({_SECRET_NAME}|{_SECRET_PREFIX})(.*)()"
    return _transform_middle_group(
        value, pattern, lambda token: permute_text(token, _TOKEN_ALPHABETS, key)
    )


def _pseudonymize_phone(value: Column, key: str) -> Column:
    """Pseudonymize a number of 8 to 15 digits, preserving the country code (only its first digit if undelimited)."""
    pattern = r"(\+\d{1,3}(?!\d)|\+\d|1[ .-]|)(.*)()"
    pseudonym = _transform_middle_group(
        value, pattern, lambda number: permute_text(number, _DIGITS, key)
    )
    return when(regexp_count(value, lit(r"\d")).between(8, 15), pseudonym)


def _pseudonymize_card(value: Column, key: str) -> Column:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""
    payload = _transform_middle_group(
        value, r"(\d)(.*)()\d", lambda middle: permute_text(middle, _DIGITS, key)
    )
    pseudonym = let(
        payload,
        lambda digits: concat(
            digits, ((10 - _luhn(concat(digits, lit("0")))) % 10).cast("string")
        ),
    )
    return when(_luhn(value) == 0, pseudonym)


def _pseudonymize_iban(value: Column, key: str) -> Column:
    """Pseudonymize an IBAN, preserving the country code and all letters and recomputing the check digits."""
    country = substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - _mod_97(concat(account, country, lit("00"))),
            account,
        )

    account = substr(value, lit(5))
    is_valid = _mod_97(concat(account, substring(value, 1, 4))) == 1
    return when(is_valid, let(permute_text(account, _DIGITS, key), build_iban))


def _pseudonymize_ssn(value: Column, key: str) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 except 666, group 01-99, serial 0001-9999."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    digits = permute(
        array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        lit([898, 99, 9999]),
        key,
    )

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return let(digits, format_ssn)


def _pseudonymize_ipv4(value: Column, key: str) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def permute_octets(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda octet: lit([0, 10, 100])[length(octet) - 1]
        )
        radices = F.transform(
            octets, lambda octet: lit([10, 90, 156])[length(octet) - 1]
        )
        digits = permute(
            zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
            radices,
            key,
        )
        return array_join(
            zip_with(
                digits, lower_bounds, lambda digit, low: (digit + low).cast("string")
            ),
            ".",
        )

    return let(split(value, r"\."), permute_octets)


def _pseudonymize_ipv6(value: Column, key: str) -> Column:
    """Pseudonymize an IPv6 address, preserving zeros and case so that compressed and expanded forms agree.

    An embedded IPv4 suffix gets the same pseudonym as the standalone address.
    """

    def permute_address(hextets: Column) -> Column:
        permuted = permute_text(lower(hextets), (string.digits[1:], "abcdef"), key)
        char_arrays = (split(text, "") for text in (hextets, permuted))
        case_restored = zip_with(
            *char_arrays,
            lambda old, new: when(old == lower(old), new).otherwise(upper(new)),
        )
        ipv4_suffix = substr(value, length(hextets) + 1)
        return concat_ws(
            "",
            case_restored,
            when(ipv4_suffix != "", _pseudonymize_ipv4(ipv4_suffix, key)),
        )

    return let(regexp_replace(value, r"\d+\..*", ""), permute_address)


def _pseudonymize_date(value: Column, key: str) -> Column:
    """Pseudonymize a date consistently across formats. Year-last dates are parsed as day-first where possible.

    Months stay within 1-9 or 10-12, and days within 1-9, 10-12 or 13-31, so the pseudonym fits the same
    width without padding and is parsed in the same field order.
    """

    def is_valid_date(fields: Column) -> Column:
        return isnotnull(
            concat_ws("-", fields[1], fields[0], fields[2]).try_cast("date")
        )

    def permute_date(fields: Column) -> Column:
        """Cycle-walk month, year and day until the date is valid, which gives a permutation of the valid dates."""
        range_indices = F.transform(
            fields,
            lambda field: sum((field > high).cast("int") for high in (9, 12, 31)),
        )
        lower_bounds = F.transform(
            range_indices, lambda i: lit([1, 10, 13, _FIRST_YEAR])[i]
        )
        radices = F.transform(range_indices, lambda i: lit([9, 3, 19, _YEARS])[i])

        def cycle_walk_step(state: Column, attempt: Column) -> Column:
            digits = permute(
                zip_with(state, lower_bounds, lambda field, low: field - low),
                radices,
                key,
            )
            next_state = zip_with(
                digits, lower_bounds, lambda digit, low: (digit + low).cast("int")
            )
            return when((attempt > 1) & is_valid_date(state), state).otherwise(
                next_state
            )

        return when(
            is_valid_date(fields),
            aggregate(
                sequence(lit(1), lit(_MAX_DATE_ATTEMPTS)), fields, cycle_walk_step
            ),
        )

    def pseudonymize_parts(parts: Column) -> Column:
        year_first = length(parts[0]) == 4
        month_first = parts[1].cast("int") > 12
        positions = (
            when(year_first, lit([1, 0, 2]))
            .when(month_first, lit([0, 2, 1]))
            .otherwise(lit([1, 2, 0]))
        )

        def format_date(fields: Column) -> Column:
            by_position = map_from_arrays(positions, fields.cast("array<string>"))
            padded = F.transform(
                parts, lambda part, i: lpad(by_position[i], length(part), "0")
            )
            return when(
                isnotnull(fields),
                interleave(padded, regexp_extract_all(value, lit(r"\D"), 0)),
            )

        return let(
            let(F.transform(positions, lambda i: parts[i].cast("int")), permute_date),
            format_date,
        )

    return let(split(value, "[-./]"), pseudonymize_parts)


def _date_pattern() -> str:
    """Build a regex for year-first and year-last dates.

    A date separated by dots or hyphens must not be part of a longer number with the same separator.
    """

    def build_pattern(sep: str) -> str:
        return rf"(?:{_YEAR}{sep}\d\d?{sep}\d\d?|\d\d?{sep}\d\d?{sep}{_YEAR})(?!\d)"

    guarded = (rf"(?<!\d{sep}){build_pattern(sep)}(?!{sep}\d)" for sep in ("-", r"\."))
    return rf"(?=\d)(?:{'|'.join(guarded)}|{build_pattern('/')})"


def _ipv6_pattern(other_types: Sequence[PiiType]) -> str:
    """Build a regex for all RFC 4291 forms, excluding `::` as a slice, scope operator or separator before other PII."""
    group = f"(?:{_HEXTET}:)"
    last_two = f"(?:{_IPV4}|{_HEXTET}:{_HEXTET})"
    suffixes = [
        *(f"{group}{{{count}}}{last_two}" for count in range(5, -1, -1)),
        _HEXTET,
        "",
    ]
    prefixes = ["", *(f"(?:{group}{{0,{count}}}{_HEXTET})?" for count in range(7))]
    forms = "|".join(
        [
            f"{group}{{6}}{last_two}",
            *(f"{prefix}::{suffix}" for prefix, suffix in zip(prefixes, suffixes)),
        ]
    )
    code_syntax = r"(?<=[\w)\]]\[)\d*::-?\d*[\],]|[A-Fa-f]*+::[A-Fa-f]*+(?![\d:])"
    separator = (
        f"(?:{_HEXTET})?::(?:{'|'.join(pii_type.pattern for pii_type in other_types)})"
    )
    return (
        rf"(?=[\dA-Fa-f]{{0,4}}+:)(?<!::)(?<!(?<![\p{{L}}\d]){_HEXTET}:)(?!{code_syntax}|{separator})(?:{forms})"
        rf"(?![\p{{L}}\d]|::|:{_HEXTET}(?![\p{{L}}\d])|\.\d+\.\d)"
    )


def _with_number_boundaries(pattern: str) -> str:
    """Add lookarounds so that `pattern` cannot match inside a longer number, such as a version or a decimal."""
    return rf"(?<!\d[.-])(?:{pattern})(?![A-Za-z\d]|[.-]\d)"


_BASE_PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        rf"{_SECRET_NAME}{_SECRET_VALUE}|(?:{_SECRET_PREFIX})[A-Za-z\d]{{16,}}",
        _pseudonymize_secret,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)(?![A-Za-z\d])",
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        _with_number_boundaries(
            r"[2-6]\d{12,18}|[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiType(
        "social_security",
        _with_number_boundaries(r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"),
        _pseudonymize_ssn,
    ),
    PiiType("date", _date_pattern(), _pseudonymize_date),
    PiiType("ip_address", _with_number_boundaries(_IPV4), _pseudonymize_ipv4),
    PiiType(
        "phone",
        _with_number_boundaries(f"{_AMERICAN_PHONE}|{_OTHER_PHONE}"),
        _pseudonymize_phone,
    ),
)
PII_TYPES = (
    *_BASE_PII_TYPES,
    PiiType("ip_address", _ipv6_pattern(_BASE_PII_TYPES), _pseudonymize_ipv6),
)


def pseudonymize(
    docs: DataFrame, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize the PII in `text`, and add a `pii` column listing each value's `kind` and `pseudonym` in order.

    For a given secret, the mapping from values to pseudonyms is deterministic and one-to-one. All other
    characters and the text length are preserved. Keys derived from the secret appear in query plans, so
    treat event logs as being as sensitive as the secret itself.

    Null and empty texts are unchanged and have no findings. Long texts are not truncated. When matches overlap,
    the leftmost takes precedence, then the type listed first. Rows are processed independently without a shuffle,
    so duplicate rows, null ids and empty input need no special handling. An existing `pii` column is overwritten.
    """
    if not secret or not pii_types:
        raise ValueError("pseudonyms need a secret and at least one kind of value")
    pii_pattern = (
        rf"(?<![\p{{L}}\d])(?:{'|'.join(pii_type.pattern for pii_type in pii_types)})"
    )

    def build_finding(value: Column) -> Column:
        cases = []
        for pii_type in pii_types:
            key = hashlib.sha256(f"{pii_type.name}|{secret}".encode()).hexdigest()
            finding = struct(
                lit(pii_type.name).alias("kind"),
                pii_type.pseudonym(value, key).alias("pseudonym"),
            )
            cases.append(when(value.rlike(rf"\A(?:{pii_type.pattern})\z"), finding))
        return coalesce(*cases)

    with_matches = prefix_input_columns(
        docs, values=regexp_extract_all(coalesce("text", lit("")), lit(pii_pattern), 0)
    )
    with_findings = with_matches.withColumn(
        "findings", F.transform("values", build_finding)
    )
    replacements = zip_with(
        "values",
        "findings",
        lambda value, finding: coalesce(finding["pseudonym"], value),
    )
    text = when(
        size("values") > 0, interleave(split("given_text", pii_pattern), replacements)
    )
    pseudonymized = with_findings.withColumn(
        "given_text", text.otherwise(col("given_text"))
    )
    return restore_input_columns(
        pseudonymized,
        pii=F.filter("findings", lambda finding: isnotnull(finding["pseudonym"])),
    )


def _transform_middle_group(
    value: Column, pattern: str, transform: Callable[[Column], Column]
) -> Column:
    """Split `value` into the three capture groups of `pattern`, transform the second, and concatenate them."""
    prefix, middle, suffix = (
        regexp_extract(value, rf"(?s)\A{pattern}\z", group) for group in (1, 2, 3)
    )
    return concat(prefix, transform(middle), suffix)


def _luhn(number: Column) -> Column:
    digits = reverse(regexp_extract_all(number, lit(r"\d"), 0)).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _mod_97(account: Column) -> Column:
    """Compute `account` modulo 97 after converting letters to numbers (A = 10, B = 11, and so on)."""
    values = F.transform(
        regexp_extract_all(account, lit(r"\w"), 0),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )
