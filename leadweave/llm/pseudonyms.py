"""Keyed, format-preserving pseudonymization of PII, using only Spark SQL functions.

Each value is validated, converted to digits, permuted by :mod:`feistel` and written back in its
original format with valid check digits. Equal values get equal pseudonyms in every document,
regardless of punctuation, distinct values never collide, and no lookup table is stored or shuffled.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.llm.feistel import Feistel, let

# Each character is replaced by one from the same alphabet, preserving case.
_ALPHABETS = [
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
]
_SYMBOL = f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS[1:]).upper()}]"
# Dates are permuted within the 270 x 271 days from this date through 1 May 2100.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (270, 271)
_DATE_LAYOUTS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_NUMBER_START = r"(?<!\d[./-])"
_NUMBER_END = r"(?![\p{L}\p{N}]|[./-]\d)"


class PiiType(NamedTuple):
    """A PII type with its regex and its rewrite function, which returns null for invalid values."""

    name: str
    pattern: str
    rewrite: Callable[[Column, Feistel], Column]


def pseudonymize(docs: DataFrame, secret: bytes, *, inverse: bool = False) -> DataFrame:
    """Pseudonymize ``text`` and list each replacement's ``kind`` and ``pseudonym`` in ``pii``.

    Covers all :data:`PII_TYPES`. Invalid dates and numbers with wrong check digits are unchanged.
    ``inverse`` restores the originals, with dates zero-padded. Keys derived from ``secret`` appear
    in query plans, so Spark's logs are as sensitive as the secret itself.

    Rows are processed independently, regardless of length, id or duplicates. Null text stays null,
    and both null and empty text get an empty list. Other columns are preserved, but an existing
    ``pii`` column is overwritten. Empty input returns no rows.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    pii_pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES)})"

    def build_replacement(value: Column) -> Column:
        def prepend_case(fallback: Column, pii_type: PiiType) -> Column:
            pseudonym = pii_type.rewrite(value, Feistel(secret, pii_type.name, inverse))
            replacement = F.struct(
                F.lit(pii_type.name).alias("kind"), pseudonym.alias("pseudonym")
            )
            return F.when(
                value.rlike(rf"\A(?:{pii_type.pattern})\z"), replacement
            ).otherwise(fallback)

        return reduce(prepend_case, reversed(PII_TYPES), F.lit(None))

    def rewrite_text(matches: Column) -> Column:
        def build_result(replacements: Column) -> Column:
            new_values = F.zip_with(
                replacements["pseudonym"], matches, lambda new, old: F.nvl(new, old)
            )
            text = _replace_matches(F.col("text"), pii_pattern, new_values)
            return F.struct(
                F.when(F.size(matches) > 0, text)
                .otherwise(F.col("text"))
                .alias("text"),
                F.filter(replacements, lambda x: F.isnotnull(x["pseudonym"])).alias(
                    "found"
                ),
            )

        return let(F.transform(matches, build_replacement), build_result)

    matches = _extract_matches(F.coalesce("text", F.lit("")), pii_pattern)
    # Wrap the rewrite in explode so that it is evaluated once, not once per output column.
    rewritten_df = docs.withColumn(
        "pii", F.explode(F.array(let(matches, rewrite_text)))
    )
    return rewritten_df.withColumns(
        {"text": F.col("pii.text"), "pii": F.col("pii.found")}
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement."""
    pieces = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(pieces, "")


def _permute_symbols(text: Column, cipher: Feistel) -> Column:
    """Permute the letters and digits as a single string, leaving other characters in place."""

    def get_alphabet(symbol: Column) -> Column:
        return F.filter(
            F.lit(_ALPHABETS), lambda alphabet: alphabet.contains(F.lower(symbol))
        )[0]

    def to_symbol(old: Column, digit: Column) -> Column:
        new = F.substr(get_alphabet(old), digit + 1, F.lit(1))
        return F.when(old == F.lower(old), new).otherwise(F.upper(new))

    def apply_cipher(symbols: Column) -> Column:
        digits = F.transform(
            symbols, lambda s: F.position(F.lower(s), get_alphabet(s)) - 1
        )
        radices = F.transform(symbols, lambda s: F.length(get_alphabet(s)))
        return F.zip_with(symbols, cipher.permute(digits, radices), to_symbol)

    return _replace_matches(
        text, _SYMBOL, let(_extract_matches(text, _SYMBOL), apply_cipher)
    )


def _permute_between(
    prefix_pattern: str, suffix_pattern: str
) -> Callable[[Column, Feistel], Column]:
    """Build a rewrite function that permutes a value but preserves its prefix and suffix."""

    def rewrite(value: Column, cipher: Feistel) -> Column:
        pattern = f"^({prefix_pattern})(.*?)({suffix_pattern})$"
        prefix, body, suffix = (F.regexp_extract(value, pattern, n) for n in (1, 2, 3))
        return F.concat(
            prefix, let(body, lambda text: _permute_symbols(text, cipher)), suffix
        )

    return rewrite


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card number, keeping the two-digit network prefix and a valid Luhn digit."""

    def with_check_digit(number: Column) -> Column:
        payload = F.left(number, F.length(number) - 1)
        reversed_digits = F.reverse(_extract_matches(payload, r"\d").cast("array<int>"))
        doubled = F.transform(reversed_digits, lambda digit, i: digit * (2 - i % 2))
        total = F.aggregate(
            doubled, F.lit(0), lambda acc, n: acc + n + (n > 9).cast("int")
        )
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    permuted = _permute_between(r"\d\d", r"\d")(value, cipher)
    return F.when(with_check_digit(value) == value, let(permuted, with_check_digit))


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IBAN, keeping the country code and recomputing the check digits."""

    def with_check_digits(iban: Column) -> Column:
        def update_remainder(remainder: Column, symbol: Column) -> Column:
            numeral = F.concat(remainder.cast("string"), F.conv(symbol, 36, 10))
            return numeral.cast("int") % 97

        country = F.left(iban, F.lit(2))
        account = F.substr(iban, F.lit(5))
        remainder = F.aggregate(
            _extract_matches(F.concat(account, country), r"\w"),
            F.lit(0),
            update_remainder,
        )
        return F.concat(
            country, F.format_string("%02d", 98 - remainder * 100 % 97), account
        )

    permuted = _permute_between(".{4}", "")(value, cipher)
    return F.when(with_check_digits(value) == value, let(permuted, with_check_digits))


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an SSN, keeping the area in 1-899 (except 666) and group and serial nonzero."""
    area, group, serial = (F.split(value, "-")[n].cast("int") for n in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return let(cipher.permute(digits, F.lit([898, 99, 9999])), format_ssn)


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IPv4 address, keeping the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    digits = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    permuted = F.zip_with(
        cipher.permute(digits, radices), lower_bounds, lambda digit, low: digit + low
    )
    return F.array_join(permuted.cast("array<string>"), ".")


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a date, mapping it to the same day regardless of its format."""
    high_radix, low_radix = _DAY_RADICES

    def dispatch_by_format(convert: Callable[[str, str], Column]) -> Column:
        cases = [(sep, convert(sep, fmt)) for sep, fmt in _DATE_LAYOUTS.items()]
        return F.coalesce(
            *[F.when(value.contains(sep), result) for sep, result in cases]
        )

    def parse_date(sep: str, fmt: str) -> Column:
        positions = [fmt.split(sep).index(field) for field in ("yyyy", "MM", "dd")]
        return F.concat_ws(
            "-", *[_extract_matches(value, r"\d+")[n] for n in positions]
        ).try_cast("date")

    def format_date(permuted: Column) -> Column:
        day = F.date_add(F.lit(_FIRST_DAY), permuted[0] * low_radix + permuted[1]).cast(
            "timestamp_ntz"
        )
        return dispatch_by_format(lambda _, fmt: F.date_format(day, fmt))

    def permute_day(day_offset: Column) -> Column:
        digits = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)
        pseudonym = let(
            cipher.permute(digits, F.lit([high_radix, low_radix])), format_date
        )
        return F.when(day_offset.between(0, high_radix * low_radix - 1), pseudonym)

    return let(
        F.datediff(dispatch_by_format(parse_date), F.lit(_FIRST_DAY)), permute_day
    )


def _with_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it doesn't match inside a longer number."""
    return f"{_NUMBER_START}(?:{pattern}){_NUMBER_END}"


# If several types match at the same position, the first one listed takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        _permute_between("", r"\.[^.]+"),
    ),
    PiiType(
        "secret",
        rf"AKIA[0-9A-Z]{{16}}|{_SECRET_LABEL}(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+",
        _permute_between(f"AKIA|{_SECRET_LABEL}", ""),
    ),
    PiiType(
        "iban",
        _with_number_boundaries(
            r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,6}(?: ?[A-Z\d]{0,2}\d)?"
        ),
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        _with_number_boundaries(
            r"(?=2[2-7]|[3-6])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiType(
        "ssn",
        _with_number_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        _pseudonymize_ssn,
    ),
    PiiType(
        "phone",
        _with_number_boundaries(
            r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
            r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+[2-9](?:[ .-]?\(?\d\)?){7,14}"
        ),
        _permute_between(r"\+[17]|\+\d\d|", ""),
    ),
    PiiType(
        "ip",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiType(
        "date",
        r"(?<!\d[./])(?:\d{4}-\d\d?-\d\d?(?!-\d)|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![./]?\d)",
        _pseudonymize_date,
    ),
)
