"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is matched by regex, validated, encoded as symbols and encrypted with a keyed
permutation. The pseudonym has the same length and punctuation and passes the same validation. Equal
values get equal pseudonyms across documents regardless of punctuation, and distinct values never
collide. This runs as a single projection of built-in functions, with no shuffle or lookup table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from wattmix.llm.corpus import pack_row_struct, let
from wattmix.llm.feistel import FeistelCipher

# There are exactly 17 * 4297 days from 1900-01-01 through 2099-12-31.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class _PiiFormat:
    """A PII pattern. ``replace`` returns a match's pseudonym, or null if it fails validation."""

    kind: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def _numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of ``pattern`` with the nth element of ``replacements``."""
    gaps = split(value, pattern)
    parts = zip_with(
        gaps, replacements.cast("array<string>"), lambda a, b: concat_ws("", a, b)
    )
    return array_join(parts, "")


def _permute_digits(digits: Column, cipher: FeistelCipher, tweak: Column) -> Column:
    return let(
        digits, lambda d: cipher.permute(d, array_repeat(lit(10), size(d)), tweak)
    )


def _luhn_check_digit(payload: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    total = aggregate(
        transform(reverse(payload), luhn_term), lit(0), lambda a, b: a + b
    )
    return pmod(-total, lit(10))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    digits = _numbers(value)
    num_digits = size(digits)
    tweak = concat(lit("card"), left(value, lit(1)))
    account = _permute_digits(F.slice(digits, 2, num_digits - 2), cipher, tweak)
    payload = concat(F.slice(digits, 1, 1), account)
    new_digits = let(payload, lambda new: array_append(new, _luhn_check_digit(new)))
    is_valid = _luhn_check_digit(F.slice(digits, 1, num_digits - 1)) == element_at(
        digits, -1
    )
    return when(is_valid, _replace_matches(value, r"\d", new_digits))


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the national number: the digits after the country code, or else the last ten."""
    country_code = regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d*(?=\d{10}$)", 0)
    national_number = substr(value, length(country_code) + 1)
    digits = _permute_digits(_numbers(national_number), cipher, lit("phone"))
    return concat(country_code, _replace_matches(national_number, r"\d", digits))


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN mod-97 check digits, with letters mapped to A=10, B=11 and so on."""
    characters = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numbers = transform(characters, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the account digits and recompute the check digits, keeping letters and country."""
    country = left(value, lit(2))
    account = substr(value, lit(5))
    permuted = _replace_matches(
        account, r"\d", _permute_digits(_numbers(account), cipher, country)
    )
    new_iban = let(
        permuted, lambda new: concat(country, _iban_check_digits(country, new), new)
    )
    return when(
        _iban_check_digits(country, account) == substring(value, 3, 2), new_iban
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (_numbers(value, r"\d+")[index] for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        new_area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    permuted = cipher.permute(symbols, lit([898, 99, 9999]), lit("ssn"))
    return when(is_valid, let(permuted, format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count: 0-9, 10-99 or 100-255."""
    octets = _numbers(value, r"\d+")
    offsets = transform(
        octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    permuted = cipher.permute(
        zip_with(octets, offsets, lambda a, b: a - b), radices, lit("ip")
    )
    return _replace_matches(
        value, r"\d+", zip_with(permuted, offsets, lambda a, b: a + b)
    )


def _make_date_pseudonymizer(
    date_format: str,
) -> Callable[[Column, FeistelCipher], Column]:
    hi_radix, lo_radix = _DAY_RADICES

    def pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
        year, month, day = (
            substring(value, date_format.index(part) + 1, len(part)).cast("int")
            for part in ("yyyy", "MM", "dd")
        )
        parsed_date = format_string("%04d-%02d-%02d", year, month, day).try_cast("date")
        ordinal = datediff(parsed_date, lit(_FIRST_DAY))
        symbols = array(floor(ordinal / lo_radix), ordinal % lo_radix)
        permuted = cipher.permute(symbols, lit([hi_radix, lo_radix]), lit("date"))
        new_date = date_add(
            lit(_FIRST_DAY), let(permuted, lambda x: x[0] * lo_radix + x[1])
        )
        return when(
            ordinal.between(0, hi_radix * lo_radix - 1),
            F.date_format(new_date, date_format),
        )

    return pseudonymize_date


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part's letters and digits within their classes, keeping the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    codes = transform(regexp_extract_all(local_part, lit(r"\p{Alnum}"), 0), F.ascii)

    def ascii_offset(code: Column) -> Column:
        is_lower = code >= ord("a")
        is_letter = code >= ord("A")
        return when(is_lower, ord("a")).when(is_letter, ord("A")).otherwise(ord("0"))

    symbols = transform(codes, lambda code: code - ascii_offset(code))
    radices = transform(codes, lambda code: when(code >= ord("A"), 26).otherwise(10))
    permuted = cipher.permute(symbols, radices, concat(lit("@"), lower(domain)))
    new_chars = zip_with(
        permuted, codes, lambda new, code: F.char(new + ascii_offset(code))
    )
    return concat(
        _replace_matches(local_part, r"\p{Alnum}", new_chars), lit("@"), domain
    )


_EMAIL_FORMAT = _PiiFormat(
    "email",
    r"[\p{L}\d._%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}+",
    _pseudonymize_email,
)


def _build_number_formats(day_first: bool) -> list[_PiiFormat]:
    grouped_card = r"[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
    north_american = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    international = r"\+\d(?:[ .()-]{0,2}\d){9,14}"
    iban = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){1,6}(?: [A-Z\d]{0,3}\d))"
    return [
        _PiiFormat("card", rf"[2-6]\d{{12,18}}|{grouped_card}", _pseudonymize_card),
        _PiiFormat("phone", f"{north_american}|{international}", _pseudonymize_phone),
        _PiiFormat("iban", iban, _pseudonymize_iban),
        _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
        _PiiFormat(
            "ip",
            rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
            _pseudonymize_ip_address,
        ),
        _PiiFormat("date", r"\d{4}-\d\d-\d\d", _make_date_pseudonymizer("yyyy-MM-dd")),
        _PiiFormat(
            "date", r"\d\d\.\d\d\.\d{4}", _make_date_pseudonymizer("dd.MM.yyyy")
        ),
        _PiiFormat(
            "date",
            r"\d\d/\d\d/\d{4}",
            _make_date_pseudonymizer("dd/MM/yyyy" if day_first else "MM/dd/yyyy"),
        ),
    ]


def _replace_pii(docs: DataFrame, cipher: FeistelCipher, day_first: bool) -> DataFrame:
    number_formats = _build_number_formats(day_first)
    # Match only standalone numbers, not parts of a word, decimal or longer dotted or dashed code.
    any_number = "|".join(fmt.pattern for fmt in number_formats)
    start = r"(?=[A-Z]{0,2}+[\d(+])(?<!\w)(?<!\d[.-])"
    end = r"(?=T\d\d:|(?!\w|[.-]\d))"
    standalone_number = f"{start}(?:{any_number}){end}"
    pii_pattern = rf"(?<![\p{{L}}\d._%+-]){_EMAIL_FORMAT.pattern}|{standalone_number}"

    def replace_match(value: Column) -> Column:
        cases = [
            when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                struct(
                    lit(fmt.kind).alias("kind"),
                    fmt.replace(value, cipher).alias("value"),
                ),
            )
            for fmt in [_EMAIL_FORMAT, *number_formats]
        ]
        return coalesce(*cases)

    # Most texts contain no digit or "@", so a cheap pre-check lets them skip the full regex.
    all_matches = regexp_extract_all("text", lit(pii_pattern), 0)
    matches = when(col("text").rlike(r"[\d@]"), all_matches).otherwise(array())
    scanned = docs.select(
        pack_row_struct(docs, "pseudonyms"), "text", matches.alias("found")
    )
    permuted = scanned.withColumn("new", transform("found", replace_match))

    replacements = zip_with("new.value", "found", lambda new, old: coalesce(new, old))
    text = when(
        size("found") > 0, _replace_matches(col("text"), pii_pattern, replacements)
    )
    pseudonyms = F.filter("new", lambda entry: entry["value"].isNotNull())
    updated_row = col("row").withField("text", text.otherwise(col("text")))
    return permuted.withColumn("row", updated_row).select(
        "row.*", pseudonyms.alias("pseudonyms")
    )


def pseudonymize(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Rewrite ``text`` and add ``pseudonyms``: the ``kind`` and new ``value`` of each replacement.

    Replaces card numbers and IBANs with valid check digits, phone numbers, US Social Security
    numbers, IPv4 addresses, valid dates from 1900 to 2099 and the local part of email addresses.
    Matches that fail validation are left unchanged. ``day_first`` parses slash-separated dates as
    dd/MM/yyyy instead of MM/dd/yyyy.

    Null and empty texts are unchanged and have no pseudonyms. Each row is processed independently
    and in full, so duplicate rows are preserved, other columns pass through and empty input gives
    empty output. Key-derived values appear in query plans, so protect event logs like the key.
    """
    return _replace_pii(docs, FeistelCipher(key), day_first)


def depseudonymize(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True), day_first).drop(
        "pseudonyms"
    )
