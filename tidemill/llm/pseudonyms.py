"""Replacing personal data by keyed pseudonyms of the same format, with built-in functions only.

A candidate is validated, reduced to its value, sent through a Feistel permutation of all valid values of its kind, and
written back in its own layout. So one value has one pseudonym in every document and layout, two values never share one,
and the text still reads naturally. There is no lookup table and no shuffle.

===============  ====================================  =============================================
Kind             Validated by                          What the pseudonym keeps
===============  ====================================  =============================================
Payment card     13 to 19 digits, network, Luhn sum    The first digit and a valid check digit
IBAN             Length and the remainder modulo 97    The country and valid check digits
Social security  Area, group and serial ranges (US)    Those ranges
Phone            North American or international form  All but the last ten digits, and at least two
IPv4 address     Four numbers up to 255                Nothing else; their lengths may change
Date             The calendar, 1900 to 2099            The century
E-mail address   Shape                                 The domain; the name's shape and accents
===============  ====================================  =============================================
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.feistel import FeistelCipher, bind_once
from tidemill.scratch import unique_name

_MONTH_REGEX = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH_REGEX = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_YEAR_REGEX = r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# The layouts of dates, in the order in which an ambiguous one is tried.
_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_REGEX}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR_REGEX}/\d\d/\d\d",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR_REGEX}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR_REGEX}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_REGEX}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR_REGEX}",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR_REGEX}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR_REGEX}",
    "MMMM d, yyyy": rf"{_MONTH_REGEX} \d\d?, {_YEAR_REGEX}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_REGEX} {_YEAR_REGEX}",
    "MMM d, yyyy": rf"{_SHORT_MONTH_REGEX} \d\d?, {_YEAR_REGEX}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH_REGEX} {_YEAR_REGEX}",
}

# The countries whose IBANs have each length. Nothing else tells where one that is written in groups ends.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_GROUPED_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# How the numbers of payment networks begin. This keeps a row of years from passing for a card.
_CARD_PREFIX_PATTERN = "^(?:2131|2[2-7]|[3-6])"
# Four or more groups of four digits. The row stops before a group that opens a value of another layout.
_CARD_GROUPS_PATTERN = r"[2-6]\d{3}(?: \d{4}){3}(?: \d{4}(?![./@_%+-]?\w| \d{6}))*+"

# What a candidate of each kind looks like. Where several fit, the first counts.
PATTERNS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z0-9]{{15,34}}|{_GROUPED_IBAN})",
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})|"
    + _CARD_GROUPS_PATTERN,
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "date": "|".join(dict.fromkeys(_DATE_FORMATS.values())),
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
}


def pseudonymize(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    kinds: Collection[str] = PATTERNS,
) -> DataFrame:
    """Replace the personal data of these ``kinds`` in ``text_column``, and add ``replaced``, the kind of each value.

    Whoever has ``key`` can link pseudonyms to values. A hash of it is part of the query plan, so treat plans and event
    logs as secret too. Candidates that fail validation stay, as does all other text. A null text stays null, with
    nothing replaced. Repeated rows get the same result. Long texts are searched whole. An empty table gives no rows,
    and an input column called ``replaced`` is overwritten. Cards in one unbroken row of groups are listed there once.
    """
    if not kinds or set(kinds) - set(PATTERNS):
        raise ValueError(f"choose kinds from {', '.join(PATTERNS)}")
    cipher = FeistelCipher(key)
    text = F.col(text_column)
    kinds = [kind for kind in PATTERNS if kind in kinds]
    # A value starts and ends at the edge of a word, but a time may follow a date.
    candidate = rf"(?<![A-Za-z0-9])(?:{'|'.join(PATTERNS[kind] for kind in kinds)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"

    def judged(found: Column) -> Column:
        def attempt(kind: str) -> Column:
            outcome = F.struct(
                F.lit(kind).alias("kind"),
                _PSEUDONYMIZERS[kind](cipher, found).alias("pseudonym"),
            )
            return F.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), outcome)

        return F.struct(
            found.alias("found"), F.coalesce(*map(attempt, kinds)).alias("outcome")
        )

    def rewritten(candidates: Column) -> Column:
        values = F.transform(
            candidates, lambda one: F.coalesce(one.outcome.pseudonym, one.found)
        )
        valid = F.filter(
            candidates.outcome, lambda outcome: outcome.pseudonym.isNotNull()
        )
        woven = F.when(
            F.size(valid) > 0, _interleave(F.split(text, candidate), values)
        ).otherwise(text)
        return F.struct(
            woven.alias("text"), F.coalesce(valid.kind, F.array()).alias("replaced")
        )

    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(candidate), 0)
    )
    result = unique_name("result")
    # A generator's output is computed once, whereas a projection would be inlined into each of its uses.
    computed = docs.withColumn(
        result,
        F.explode(F.transform(F.array(F.transform(candidates, judged)), rewritten)),
    )
    return computed.withColumns(
        {text_column: F.col(result).text, "replaced": F.col(result).replaced}
    ).drop(result)


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _replace_preserving_format(
    found: Column, symbol: str, replace: Callable[[Column], Column]
) -> Column:
    """Replace the characters of ``found`` that match ``symbol``, as one string. Null if ``replace`` gives null."""
    replacement = bind_once(
        F.array_join(F.regexp_extract_all(found, F.lit(symbol), 0), ""), replace
    )
    return bind_once(
        replacement,
        lambda new: F.when(
            new.isNotNull(), _interleave(F.split(found, symbol), F.split(new, ""))
        ),
    )


def _luhn_check_digit(payload: Column) -> Column:
    """The check digit that completes ``payload``."""

    def term(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), term),
        F.lit(0),
        lambda so_far, one: so_far + one,
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _pseudonymize_card_groups(cipher: FeistelCipher, found: Column) -> Column:
    """A card may begin at any group of a row. Of valid ones that overlap, the leftmost counts."""

    def scanned(groups: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(groups) - 4, F.lit(0)))
        windows = F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *[F.get(groups, start + at) for at in range(4)]
            ),
        )
        return bind_once(
            F.transform(windows, lambda window: _pseudonymize_card(cipher, window)),
            lambda cards: chosen(groups, cards),
        )

    def chosen(groups: Column, cards: Column) -> Column:
        # One letter for each group: a card begins there (c), an earlier card covers it (x), or it stays (-).
        valid = F.array_join(
            F.transform(
                groups, lambda _, at: F.nvl2(F.get(cards, at), F.lit("c"), F.lit("-"))
            ),
            "",
        )

        def written(role: Column, at: Column) -> Column:
            return F.when(role == "c", cards[at]).when(role == "-", groups[at])

        parts = F.transform(
            F.split(F.regexp_replace(valid, "c...", "cxxx"), ""), written
        )
        return F.when(F.exists(cards, F.isnotnull), F.array_join(parts, " "))

    return bind_once(
        F.when(found.rlike(r"^\d{4} \d{4} "), F.split(found, " ")).otherwise(
            F.array(found)
        ),
        scanned,
    )


def _pseudonymize_card(cipher: FeistelCipher, found: Column) -> Column:
    def replace(digits: Column) -> Column:
        network = F.left(digits, F.lit(1))
        account = F.substring(digits, 2, F.length(digits) - 2)
        valid = digits.rlike(_CARD_PREFIX_PATTERN) & (
            _luhn_check_digit(F.concat(network, account)) == F.right(digits, F.lit(1))
        )
        payload = F.concat(
            network, cipher.permute_symbols(account, F.concat(F.lit("card"), network))
        )
        return F.when(
            valid, bind_once(payload, lambda new: F.concat(new, _luhn_check_digit(new)))
        )

    return _replace_preserving_format(found, r"\d", replace)


def _iban_check_digits(country: Column, account: Column) -> Column:
    """The two check digits of an account, in which letters count as 10 to 35."""

    def absorb(remainder: Column, symbol: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(symbol, 36, 10)).cast("int") % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), absorb
    )
    return F.format_string("%02d", 98 - remainder)


def _pseudonymize_iban(cipher: FeistelCipher, found: Column) -> Column:
    def replace(symbols: Column) -> Column:
        country = F.left(symbols, F.lit(2))
        account = F.substring(symbols, 5, F.length(symbols))
        valid = (F.length(account) >= 11) & (
            _iban_check_digits(country, account) == F.substring(symbols, 3, 2)
        )
        permuted = F.upper(
            cipher.permute_symbols(F.lower(account), F.concat(F.lit("iban"), country))
        )
        return F.when(
            valid,
            bind_once(
                permuted,
                lambda new: F.concat(country, _iban_check_digits(country, new), new),
            ),
        )

    return _replace_preserving_format(found, "[A-Z0-9]", replace)


def _pseudonymize_ssn(cipher: FeistelCipher, found: Column) -> Column:
    """Areas run from 1 to 899 without 666, groups from 1 to 99, and serials from 1 to 9999."""
    area, group, serial = (F.split(found, "-")[at].cast("long") for at in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def written(new: Column) -> Column:
        area = F.floor(new / (99 * 9999)) + 1
        parts = (
            area + (area >= 666).cast("long"),
            F.floor(new / 9999) % 99 + 1,
            new % 9999 + 1,
        )
        return F.format_string("%03d-%02d-%04d", *parts)

    return F.when(
        valid,
        bind_once(cipher.permute_number(rank, 898 * 99, 9999, F.lit("ssn")), written),
    )


def _pseudonymize_phone(cipher: FeistelCipher, found: Column) -> Column:
    def replace(digits: Column) -> Column:
        north_american = ~found.startswith("+") | (
            digits.startswith("1") & (F.length(digits) == 11)
        )
        kept = F.greatest(F.length(digits) - 10, F.when(north_american, 0).otherwise(2))
        subscriber = F.substring(digits, kept + 1, F.length(digits))
        return F.concat(
            F.left(digits, kept), cipher.permute_symbols(subscriber, F.lit("phone"))
        )

    return _replace_preserving_format(found, r"\d", replace)


def _pseudonymize_ipv4(cipher: FeistelCipher, found: Column) -> Column:
    number = reduce(
        lambda upper, at: upper * 256 + F.split(found, r"\.")[at].cast("long"),
        range(4),
        F.lit(0),
    )

    def written(new: Column) -> Column:
        return F.format_string(
            "%d.%d.%d.%d", *[F.shiftright(new, bits) % 256 for bits in (24, 16, 8, 0)]
        )

    return bind_once(
        cipher.permute_number(number, 1 << 16, 1 << 16, F.lit("ipv4")), written
    )


def _pseudonymize_date(cipher: FeistelCipher, found: Column) -> Column:
    def reading(layout: str) -> Column:
        day = F.when(
            found.rlike(f"^{_DATE_FORMATS[layout]}$"), F.try_to_date(found, layout)
        )
        return F.when(
            day.isNotNull(), F.struct(day.alias("day"), F.lit(layout).alias("layout"))
        )

    def moved(read: Column) -> Column:
        # The 1900s have 397 * 92 days, and the 2000s have 487 * 75.
        early = F.year(read.day) < 2000
        first = F.make_date(F.when(early, 1900).otherwise(2000), F.lit(1), F.lit(1))
        highs = F.when(early, 397).otherwise(487)
        lows = F.when(early, 92).otherwise(75)
        days = cipher.permute_number(
            F.datediff(read.day, first), highs, lows, F.lit("date")
        )
        return F.when(
            read.isNotNull(),
            F.call_function("date_format", first + days.cast("int"), read.layout),
        )

    return bind_once(F.coalesce(*map(reading, _DATE_FORMATS)), moved)


def _pseudonymize_email(cipher: FeistelCipher, found: Column) -> Column:
    name = F.substring_index(found, "@", 1)
    domain = F.substring_index(found, "@", -1)
    permuted = cipher.permute_symbols(
        F.lower(name), F.concat(F.lit("email@"), F.lower(domain))
    )

    def in_case_of(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.concat_ws(
        "@",
        F.array_join(
            F.zip_with(F.split(name, ""), F.split(permuted, ""), in_case_of), ""
        ),
        domain,
    )


_PSEUDONYMIZERS = dict(
    email=_pseudonymize_email,
    iban=_pseudonymize_iban,
    card=_pseudonymize_card_groups,
    ssn=_pseudonymize_ssn,
    ipv4=_pseudonymize_ipv4,
    date=_pseudonymize_date,
    phone=_pseudonymize_phone,
)
