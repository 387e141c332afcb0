"""PII formats: detection patterns, validators and format-preserving pseudonymisation functions."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoterms.llm.columns import find_all, let, replace_each
from geoterms.llm.feistel import FeistelCipher

MONTHS = "January February March April May June July August September October November December".split()
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IR IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Certainty levels. When two findings partially overlap, the one with higher certainty is pseudonymised.
POSSIBLE, LIKELY, SURE = range(3)

_SHORT_MONTHS = [name[:3] for name in MONTHS]
_FIRST_DAY = date(1900, 1, 1)
# The years 1900 to 2099 span 17 * 4297 days.
_DAY_RADICES = [17, 4297]
_YEAR = r"(?:19|20)\d\d"
_MONTH_NAME = f"(?:{'|'.join(MONTHS)}|{'|'.join(_SHORT_MONTHS)})"
_ACCESS_KEY_LABEL = "A[KS]IA"
_PASSWORD_LABEL = r"""(?i:password|passwd|pwd)["']? ?[=:] ?"""
_DIGEST_LABEL = "(?i:commit|checksum|digest|md5|sha-?(?:1|256|512))[ :=]{1,2}"
_CARD = r"(?:\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
# Scripts in which no space need separate a word from an address: Thai to Khmer, kana, Han and Hangul.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{9FFF}\x{AC00}-\x{D7AF}"
)
_ALNUM_CHAR = rf"[\p{{L}}\p{{M}}\p{{Nd}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_UNSPACED_ALNUM_CHAR = rf"[\p{{L}}\p{{M}}\p{{Nd}}&&[{_UNSPACED_SCRIPT_RANGES}]]"
_LOCAL_PART_CHAR = f"[{_ALNUM_CHAR}[._%+-]]"
_DOMAIN = rf"@(?:[{_ALNUM_CHAR}[-]]{{1,63}}+\.){{1,8}}[{_ALNUM_CHAR}&&\D]{{2,24}}+"


@dataclass(frozen=True)
class Format:
    """A regex for one kind of PII, with ``before`` and ``after`` lookarounds that define its boundaries.

    ``valid_part`` returns the whole match, its longest valid prefix, or null. Matches of a format may overlap unless
    its length is ``unbounded``, where that would take quadratic time. Bounded matches start with an ASCII character.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]
    valid_part: Callable[[Column], Column] = lambda value: value
    certainty: int = SURE
    # By default, match a number only if it is not part of a longer, decimal or dotted number.
    before: str = r"(?<!\d)(?<!\d[.-](?=\d))"
    after: str = r"(?![.-]?\d)"
    unbounded: bool = False
    # Prefilter: a much cheaper pattern that occurs in every value of this format.
    hint: str = "[0-9]"

    @property
    def search(self) -> str:
        """Regex that captures a candidate in group 1. It consumes the candidate if unbounded, otherwise one byte."""
        if self.unbounded:
            return f"{self.before}({self.pattern}){self.after}"
        return f"(?=({self.pattern}){self.after}){self.before}."


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return find_all(value, pattern).cast("array<long>")


def _replace_digits(value: Column, digits: Column, pattern: str = r"\d") -> Column:
    return replace_each(value, pattern, digits.cast("array<string>"))


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return (
        F.aggregate(terms, F.lit(0).cast("long"), lambda total, term: total + term) % 10
    )


def _valid_card(value: Column) -> Column:
    return F.when(_luhn_sum(_extract_numbers(value)) == 0, value)


def _mistyped_card(value: Column) -> Column:
    return F.when(_luhn_sum(_extract_numbers(value)) != 0, value)


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving its first digit (the industry identifier) and its Luhn sum, valid or not."""

    def rewrite(digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return F.array_append(
                payload,
                F.pmod(_luhn_sum(digits) - _luhn_sum(F.array_append(payload, 0)), 10),
            )

        account = cipher.permute(F.slice(digits, 2, F.size(digits) - 2), 10, "card")
        return _replace_digits(
            value, let(F.array_prepend(account, digits[0]), append_check_digit)
        )

    return let(_extract_numbers(value), rewrite)


def _with_check_digits(iban: Column) -> Column:
    country = F.substring(iban, 1, 2)
    account = F.substr(iban, F.lit(5))
    numbers = F.transform(
        find_all(F.concat(account, country, F.lit("00")), r"\w"),
        lambda char: F.conv(char, 36, 10),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: F.concat(acc.cast("string"), x).cast("int") % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _valid_iban(value: Column) -> Column:
    """Trim to the country's IBAN length and validate, since trailing text such as an amount can match as extra groups."""
    length_pattern = "|".join(
        rf"(?:{'|'.join(codes.split())})(?: ?\w){{{n - 2}}}"
        for n, codes in IBAN_COUNTRIES.items()
    )
    trimmed = F.regexp_substr(value, F.lit(rf"^(?:{length_pattern})\b"))
    return let(trimmed, lambda iban: F.when(_with_check_digits(iban) == iban, iban))


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    account = F.substr(value, F.lit(5))
    permuted = _replace_digits(
        account, cipher.permute(_extract_numbers(account), 10, "iban")
    )
    return let(F.concat(F.substring(value, 1, 4), permuted), _with_check_digits)


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the ranges its pattern enforces: area 1 to 899 except 666, and non-zero group and serial."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return let(cipher.permute(ranks, F.lit([898, 99, 9999]), "ssn"), format_ssn)


def _permute_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute only the last ten digits, so a number maps consistently with or without its country code."""

    def rewrite(digits: Column) -> Column:
        prefix_len = F.greatest(F.size(digits) - 10, F.lit(0))
        permuted = F.concat(
            F.slice(digits, 1, prefix_len),
            cipher.permute(F.slice(digits, prefix_len + 1, 10), 10, "phone"),
        )
        return _replace_digits(value, permuted)

    return let(_extract_numbers(value), rewrite)


def _valid_ip_address(value: Column) -> Column:
    return F.when(F.array_max(_extract_numbers(value, r"\d+")) < 256, value)


def _permute_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    return _replace_digits(
        value, cipher.permute(_extract_numbers(value, r"\d+"), 256, "ip"), r"\d+"
    )


def _parse_date_parts(parts: Column, order: str) -> Column:
    year, month, day = (parts[order.index(part)] for part in "ymd")
    month_from_name = F.array_position(
        F.lit(_SHORT_MONTHS), F.substring(month, 1, 3)
    ).cast("string")
    return F.concat_ws(
        "-", year, F.when(month.rlike(r"\d"), month).otherwise(month_from_name), day
    ).try_cast("date")


def _valid_date(value: Column, *, order: str) -> Column:
    return F.when(_parse_date_parts(find_all(value, r"\w+"), order).isNotNull(), value)


def _permute_date(value: Column, cipher: FeistelCipher, *, order: str) -> Column:
    """Permute a date by its day offset, so the same date gets the same pseudonym in every format."""
    month_names = F.lit(MONTHS)
    short_month_names = F.lit(_SHORT_MONTHS)

    def rewrite(parts: Column) -> Column:
        month, day = (parts[order.index(part)] for part in "md")
        has_month_name = ~month.rlike(r"\d")
        is_abbreviated = ~F.array_contains(month_names, month)
        day_offset = F.datediff(_parse_date_parts(parts, order), F.lit(_FIRST_DAY))
        is_zero_padded = day.startswith("0") | (
            ~has_month_name & (F.length(day) == 2) & (F.length(month) == 2)
        )

        def format_date(new_date: Column) -> Column:
            def format_part(part: Column) -> Column:
                return F.when(is_zero_padded, F.format_string("%02d", part)).otherwise(
                    part.cast("string")
                )

            month_name = F.element_at(
                F.when(is_abbreviated, short_month_names).otherwise(month_names),
                F.month(new_date),
            )
            formatted_parts = {
                "y": F.year(new_date).cast("string"),
                "m": F.when(has_month_name, month_name).otherwise(
                    format_part(F.month(new_date))
                ),
                "d": format_part(F.day(new_date)),
            }
            return replace_each(
                value, r"\w+", F.array(*(formatted_parts[part] for part in order))
            )

        high, low = _DAY_RADICES
        permuted = cipher.permute(
            F.array(F.floor(day_offset / low), day_offset % low),
            F.lit([high, low]),
            "date",
        )
        permuted_date = let(
            permuted,
            lambda digits: F.date_add(
                F.lit(_FIRST_DAY), (digits[0] * low + digits[1]).cast("int")
            ),
        )
        return let(permuted_date, format_date)

    return let(find_all(value, r"\w+"), rewrite)


def _date_format(pattern: str, order: str, **boundaries: str) -> Format:
    return Format(
        "date",
        pattern,
        partial(_permute_date, order=order),
        partial(_valid_date, order=order),
        **boundaries,
    )


@cache
def alphabets() -> list[range]:
    """Return the code point ranges within which letters, marks and digits are permuted.

    Each range is a contiguous run of one Unicode category, or of alternating uppercase and lowercase letters. Only
    characters supported by every Java version are included.
    """

    def get_category(code_point: int) -> str:
        legacy = unicodedata.ucd_3_2_0.category(chr(code_point))
        return (
            legacy
            if legacy == unicodedata.category(chr(code_point))
            and (legacy[0] in "LM" or legacy == "Nd")
            else ""
        )

    def get_group_key(code_point: int) -> str:
        category = get_category(code_point)
        return (
            "alternating"
            if category
            and category
            not in (get_category(code_point - 1), get_category(code_point + 1))
            else category
        )

    runs = (
        list(code_points)
        for key, code_points in groupby(range(1, 0xFFFF), get_group_key)
        if key
    )
    return [range(run[0], run[-1] + 1) for run in runs]


def _permute_alphanumerics(
    value: Column, cipher: FeistelCipher, *, changing: str, tweak: str
) -> Column:
    """Permute characters matching ``changing`` within their alphabets, preserving character class and script."""
    boundaries = sorted(
        {0, *(bound for run in alphabets() for bound in (run.start, run.stop))}
    )
    all_boundaries, alphabet_starts = (
        F.split(F.lit(" ".join(map(str, code_points))), " ").cast("array<int>")
        for code_points in (boundaries, (run.start for run in alphabets()))
    )

    def encode_char(char: Column) -> Column:
        def encode_in_range(start: Column, stop: Column) -> Column:
            return F.struct(
                start.alias("first"),
                (stop - start).alias("radix"),
                (code_point - start).alias("digit"),
            )

        def encode_with_bounds(bounds: Column) -> Column:
            start = F.array_max(F.filter(bounds, lambda bound: bound <= code_point))
            stop = F.array_min(F.filter(bounds, lambda bound: bound > code_point))
            return F.when(
                F.array_contains(alphabet_starts, start), encode_in_range(start, stop)
            ).otherwise(encode_in_range(code_point, code_point + 1))

        code_point = F.ascii(char)
        return encode_with_bounds(
            F.when(
                code_point < 128, F.lit([bound for bound in boundaries if bound < 128])
            ).otherwise(all_boundaries)
        )

    def decode_char(encoded_char: Column, digit: Column) -> Column:
        return F.decode(
            F.unhex(F.lpad(F.hex(encoded_char["first"] + digit), 8, "0")), "UTF-32"
        )

    def rewrite(encoded_chars: Column) -> Column:
        permuted = let(
            encoded_chars["radix"],
            lambda radices: cipher.permute(encoded_chars["digit"], radices, tweak),
        )
        return F.zip_with(encoded_chars, permuted, decode_char)

    return replace_each(
        value,
        changing,
        let(F.transform(find_all(value, changing), encode_char), rewrite),
    )


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the alphanumeric characters of an email address, except for its top-level domain."""
    tld = F.substring_index(value, ".", -1)
    without_tld = F.left(value, F.length(value) - F.length(tld))
    return F.concat(
        _permute_alphanumerics(
            without_tld, cipher, changing=r"[\p{L}\p{M}\p{Nd}]", tweak="email"
        ),
        tld,
    )


def _permute_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an access key or password, preserving its leading label."""
    label = f"^(?:{_ACCESS_KEY_LABEL}|{_PASSWORD_LABEL})"
    new_secret = _permute_alphanumerics(
        F.regexp_replace(value, label, ""),
        cipher,
        changing=_ALNUM_CHAR,
        tweak="credential",
    )
    return F.concat(F.regexp_extract(value, label, 0), new_secret)


def _permute_hex_secret(value: Column, cipher: FeistelCipher) -> Column:
    digits = F.transform(find_all(value, "."), lambda char: F.conv(char, 16, 10))
    permuted = F.array_join(
        F.transform(cipher.permute(digits, 16, "hex"), lambda digit: F.hex(digit)), ""
    )
    return let(
        permuted,
        lambda new_value: F.when(value == F.lower(value), F.lower(new_value)).otherwise(
            new_value
        ),
    )


def _valid_hex_secret(value: Column) -> Column:
    return F.when(value.rlike(r"\d") & value.rlike(r"\D"), value)


_WORD_BOUNDARIES = {"before": r"(?<!\p{Alnum})", "after": r"(?!\p{Alnum})"}
_NUMBER_BOUNDARIES = {"before": r"(?<!\d)", "after": r"(?!\d)"}
_DOTTED_NUMBER_BOUNDARIES = {
    "before": r"(?<!\d)(?<!\d\.)(?<!\bv)",
    "after": r"(?!\.?\d)",
}

# If several formats match the same span, the first that validates takes precedence. Every quantifier is bounded, or
# possessive over a single character class, so no input can overflow the stack in Java's regex engine.
FORMATS = (
    Format(
        "email",
        f"(?:(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++|(?<!{_UNSPACED_ALNUM_CHAR}){_UNSPACED_ALNUM_CHAR}++){_DOMAIN}",
        _permute_email,
        before="",
        after="",
        unbounded=True,
        hint="@",
    ),
    Format(
        "hex_secret",
        r"\p{XDigit}++",
        _permute_hex_secret,
        _valid_hex_secret,
        before=rf"(?=\p{{XDigit}}{{32}})(?<!\p{{Alnum}})(?<!{_DIGEST_LABEL})",
        after=r"(?!\p{Alnum})",
        unbounded=True,
    ),
    Format(
        "access_key",
        rf"{_ACCESS_KEY_LABEL}[A-Z0-9]{{16}}",
        _permute_credential,
        hint=_ACCESS_KEY_LABEL,
        **_WORD_BOUNDARIES,
    ),
    Format(
        "password",
        rf"{_PASSWORD_LABEL}[\S&&[^{_UNSPACED_SCRIPT_RANGES}]]{{4,}}+",
        _permute_credential,
        before="",
        after="",
        unbounded=True,
        hint="[=:]",
    ),
    Format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _permute_iban,
        _valid_iban,
        before="",
        after=r"(?!\p{Alnum})",
    ),
    Format(
        "card",
        f"(?=[3-6]){_CARD}",
        _permute_card,
        _valid_card,
        before=r"(?<!\d)(?<!\d\.(?=\d{5}))",
        after=r"(?!\d)",
    ),
    Format("card", f"(?=[0-27-9]){_CARD}", _permute_card, _valid_card, LIKELY),
    Format(
        "card_like",
        r"\d{16}|\d{4}(?:[ -]\d{4}){3}",
        _permute_card,
        _mistyped_card,
        POSSIBLE,
        before=r"(?<!\p{Alnum})(?<!\d[.-])(?<![A-Z]{2}\d\d(?: [A-Z0-9]{4}){0,3} )",
        after=r"(?!\p{Alnum}|[.-]\d)",
    ),
    Format("ssn", r"(?=\d)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _permute_ssn),
    Format(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _permute_ip_address,
        _valid_ip_address,
        **_DOTTED_NUMBER_BOUNDARIES,
    ),
    Format(
        "phone",
        r"(?=[+(\d])(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _permute_phone,
    ),
    Format(
        "phone",
        r"\+(?:1(?:[ ()-]{0,2}\d){10}|\d(?:[ ()-]{0,2}\d){7,14})",
        _permute_phone,
        certainty=LIKELY,
    ),
    _date_format(rf"{_YEAR}[-/]\d\d[-/]\d\d", "ymd", **_NUMBER_BOUNDARIES),
    _date_format(
        rf"(?=[\dA-S])(?:\d\d?/\d\d?/|{_MONTH_NAME} \d\d?, ){_YEAR}",
        "mdy",
        **_NUMBER_BOUNDARIES,
    ),
    _date_format(
        rf"\d\d?(?:[./]\d\d?[./]| {_MONTH_NAME} ){_YEAR}",
        "dmy",
        **_DOTTED_NUMBER_BOUNDARIES,
    ),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))
