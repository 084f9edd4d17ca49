"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, bank accounts, social security numbers, phone numbers, IP
addresses and dates are numbers from a known range.  Each is run through a
Feistel network over that range, a permutation that only the key can undo.
The pseudonym is again a valid number of the same format, different values
never collide, and equal values get equal pseudonyms, so they stay linked
across documents.  Mail addresses and secrets have no numeric range; they
get letters or digits from a keyed hash of the value.

A candidate that fails its check (Luhn for cards, modulo 97 for accounts,
impossible dates, octets over 255) is ordinary text and stays as it is.

Everything is a Spark SQL expression.  The text is cut at the candidates,
each candidate is mapped, and the pieces are joined again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Country codes with the fewest and most digits of their national numbers.  For
# other countries only the limit of 15 digits with the country code is known.
NATIONAL_DIGITS = {
    "1|7|30|44|52|57|58|90|91": (10, 10),
    "54": (10, 11),
    "27|31|33|34|41|48|61|212|213|351|380|420": (9, 9),
    "45|47|65|216|852": (8, 8),
    r"\d{1,2}": (7, 13),
    r"\d{3}": (7, 12),
}

# Country codes have one digit, two, or else three.
COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"


def _international() -> str:
    """Pattern of a phone number with its country code.

    Digit groups belong to the number up to the length used in its country.
    A group after a space that starts a value of another kind never does."""
    apart = rf"(?:{OCTET}\.){{3}}{OCTET}|(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d[./][0-3]\d[./](?:19|20)\d\d"
    # These could also be the middle of a number that has just begun.
    later = r"\d{3}-\d\d-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    area_end = r"(?<=\(\d{1,5})\)[ .-]?"
    digit = rf"(?:[.-](?=\d\d)| (?=\d\d)(?!(?:{apart})(?!\d))|{area_end})?\d"
    late_digit = rf"(?:[.-](?=\d\d)| (?=\d\d)(?!(?:{apart}|{later})(?!\d)))?\d"
    start = r"[ .-]?(?:\(0\)[ .-]?)?\(?\d"
    numbers = [
        rf"(?:{land}){start}(?:{digit}){{6}}(?:{late_digit}){{{least - 7},{most - 7}}}(?!\d)"
        for land, (least, most) in NATIONAL_DIGITS.items()
    ]
    # After an area code in brackets, two groups are a whole number.
    grouped = rf"\d{{1,3}}[ .-]?\((?!0\))\d{{1,5}}\)[ .-]?\d{{3,4}}(?:[.-]| (?!{apart}))\d{{4}}(?!\d)"
    short = rf"\d{{1,3}}{start}(?:{digit}){{2,5}}"
    return rf"\+(?:{'|'.join([*numbers[:-2], grouped, *numbers[-2:], short])})"


# Countries by the length of their account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


def _account() -> str:
    """Pattern of an account number, in groups of four or without spaces.

    The length of the country tells where it ends, so a short word after it is
    not taken for its last group.  With an unlisted country it ends at a space,
    unless its groups are spaced."""
    forms = []
    for length, lands in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf" ?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{lands})\d\d(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}(?![A-Za-z0-9])")
    spaced = r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?"
    return "|".join([*forms, r"[A-Z]{2}\d\d[A-Z0-9]{8,31}", spaced])


# One pattern per kind, in the order in which they are tried at a position.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,5}[A-Za-z]{2,24}",
    "secret": r"(?<![A-Za-z0-9])(?=\d{0,63}[A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|AKIA[0-9A-Z]{16})(?![A-Za-z0-9])",
    "iban": rf"(?<![A-Za-z0-9])(?:{_account()})(?![A-Za-z0-9])",
    "ip": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    "date": r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d-]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\d+])(?:{_international()}|\(\d{{3}}\) ?\d{{3}}[ .-]\d{{4}}|\d{{3}}-\d{{3}}-\d{{4}}|\d{{3}}\.\d{{3}}\.\d{{4}})(?!\d)",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])",
}
CANDIDATE = "|".join(PATTERNS.values())
# Every candidate holds one of these; secrets can be letters only.
NEEDED = "[0-9@]|AKIA|[a-f]{32}|[A-F]{32}"
ROUNDS = 8
# Dates are permuted within these 73,000 days, 1900-01-01 to 2099-11-13.
FIRST_DAY, DAY_RANGE = "1900-01-01", (250, 292)
HEX, LETTERS = "0123456789abcdef", "abcdefghijklmnop"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; inside a lambda Spark
    would otherwise compute it again at every mention."""
    return F.transform(F.array(value), use)[0]


def _draw(key: str, *parts: Column) -> Column:
    """60 keyed pseudo-random bits as a bigint."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, size: tuple, key: str, kind: str) -> Column:
    """Permute the pair (``left``, ``right``) of Z_a x Z_b, ``size`` = (a, b).

    Each round adds a keyed function of one half to the other half, modulo
    that half's size, so every round can be undone.  Returns a struct with
    the fields ``l`` and ``r``."""
    a, b = [s if isinstance(s, Column) else F.lit(s) for s in size]
    a, b = a.cast("bigint"), b.cast("bigint")

    def one_round(s: Column, i: Column) -> Column:
        on_left = i % 2 == 0
        other = F.when(on_left, s["r"]).otherwise(s["l"])
        f = _draw(key, F.lit(kind), i, a, b, other)
        return F.struct(
            F.when(on_left, F.pmod(s["l"] + f, a)).otherwise(s["l"]).alias("l"),
            F.when(on_left, s["r"]).otherwise(F.pmod(s["r"] + f, b)).alias("r"),
        )

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, one_round)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute the digit strings of one length (2 to 36 digits)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    rest = n - half
    size = (F.pow(F.lit(10), half), F.pow(F.lit(10), rest))
    moved = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size, key, kind)
    return _let(
        moved, lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), rest, "0"))
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(shape: Column, digits: Column) -> Column:
    """Put ``digits`` in place of the digits of ``shape``, one by one."""
    gaps = F.split(shape, "[0-9]", -1)
    return _let(
        digits,
        lambda d: F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.substring(d, i + 1, F.lit(1)))), ""),
    )


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string; 0 modulo 10 for a valid card number."""

    def total(turned: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            d = F.substring(turned, i, F.lit(1)).cast("int")
            return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

        return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add)

    return _let(F.reverse(digits), total)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")

    def checked(body: Column) -> Column:
        return F.concat(body, F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))

    return F.when(luhn_sum(digits) % 10 == 0, _refill(value, _let(body, checked))).otherwise(value)


def _mod97(account: Column) -> Column:
    """Remainder of an account with its first four characters moved last,
    letters read as 10 to 35."""

    def rest(turned: Column) -> Column:
        def add(rest: Column, i: Column) -> Column:
            c = F.ascii(F.substring(turned, i, F.lit(1)))
            return F.when(c < 58, rest * 10 + c - 48).otherwise(rest * 100 + c - 55) % 97

        return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add)

    return _let(F.concat(F.substring(account, F.lit(5), F.length(account) - 4), F.substring(account, 1, 4)), rest)


def _iban(value: Column, key: str) -> Column:
    account = F.replace(value, F.lit(" "), F.lit(""))
    land, body = F.substring(account, 1, 2), F.substring(account, F.lit(5), F.length(account) - 4)
    numbers = _digits(body)
    new = _refill(body, F.when(F.length(numbers) > 1, permute_digits(numbers, key, "iban")).otherwise(numbers))

    def checked(new: Column) -> Column:
        check = F.lpad((98 - _mod97(F.concat(land, F.lit("00"), new))).cast("string"), 2, "0")
        return _digits(F.concat(check, new))

    return F.when(_mod97(account) == 1, _refill(value, _let(new, checked))).otherwise(value)


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = [F.substring(value, p, n).cast("int") for p, n in ((1, 3), (5, 2), (8, 4))]
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    # Areas 1 to 899 without 666 are numbered 0 to 897.
    index = area - 1 - F.when(area > 666, 1).otherwise(0)
    moved = feistel(index, (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key, "ssn")

    def written(s: Column) -> Column:
        new_area = s["l"] + 1 + F.when(s["l"] >= 665, 1).otherwise(0)
        return F.format_string("%03d-%02d-%04d", new_area, F.floor(s["r"] / 9999) + 1, s["r"] % 9999 + 1)

    return F.when(valid, _let(moved, written)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    o = F.transform(F.split(value, "[.]"), lambda x: x.cast("int"))
    moved = feistel(o[0] * 256 + o[1], o[2] * 256 + o[3], (65536, 65536), key, "ip")

    def written(s: Column) -> Column:
        octets = [F.floor(s["l"] / 256), s["l"] % 256, F.floor(s["r"] / 256), s["r"] % 256]
        return F.concat_ws(".", *[x.cast("string") for x in octets])

    return _let(moved, written)


def _date(value: Column, key: str) -> Column:
    """Year first, or day first; a date valid only with the month first is
    read that way.  Dates outside the permuted range stay."""

    def moved(pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        a, b = DAY_RANGE
        moved = feistel(F.floor(day / b), day % b, DAY_RANGE, key, "date")
        day_after = _let(moved, lambda s: (s["l"] * b + s["r"]).cast("int"))
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), day_after)
        return F.when(day.between(0, a * b - 1), F.date_format(new, pattern))

    cases = F.when(value.substr(5, 1) == "-", moved("yyyy-MM-dd"))
    for sep in "./":
        either = F.coalesce(moved(f"dd{sep}MM{sep}yyyy"), moved(f"MM{sep}dd{sep}yyyy"))
        cases = cases.when((value.substr(3, 1) == sep) & (value.substr(6, 1) == sep), either)
    return F.coalesce(cases, value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the national number is permuted, so it has the
    same pseudonym with and without the code."""
    land = F.regexp_extract(value, rf"^\+(?:{COUNTRY_CODE})(?=(?:\D{{0,4}}\d){{4}})", 0)
    rest = F.substring(value, F.length(land) + 1, F.length(value))
    return F.concat(land, _refill(rest, permute_digits(_digits(rest), key, "phone")))


def _letters(value: Column, length: Column, key: str, kind: str) -> Column:
    """``length`` letters (up to 320) from a keyed hash of ``value``."""
    stream = F.concat(*[F.sha2(F.concat_ws("|", F.lit(f"{key}|{kind}|{i}"), value), 256) for i in range(5)])
    return F.substring(F.translate(stream, HEX, LETTERS), F.lit(1), length)


def _email(value: Column, key: str) -> Column:
    """Name and domain get letters of the same length; the last label of the
    domain stays.  Addresses of one domain keep a common domain."""
    low = F.lower(value)
    name, domain = F.substring_index(low, "@", 1), F.substring_index(low, "@", -1)
    last = F.substring_index(domain, ".", -1)
    body = F.length(domain) - F.length(last) - 1
    return F.concat(
        _letters(low, F.length(name), key, "name"), F.lit("@"), _letters(domain, body, key, "domain"), F.lit("."), last
    )


def _secret(value: Column, key: str) -> Column:
    new = F.substring(F.sha2(F.concat_ws("|", F.lit(f"{key}|secret"), F.lower(value)), 256), F.lit(1), F.length(value))
    return F.when(F.upper(value) == value, F.upper(new)).otherwise(new)


MAPPERS = {
    "email": _email, "secret": _secret, "iban": _iban, "ip": _ip, "date": _date, "ssn": _ssn, "phone": _phone,
    "card": _card,
}


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, plus
    ``n_replaced``, the number of values replaced in the row.

    ``key`` is the secret of the permutation: the same key gives the same
    pseudonyms in every run.  All other columns and every character outside a
    replaced value stay as they are; only an IP address can change its
    length.  A NULL text stays NULL with 0 replacements.  A column of ``docs`` named
    ``n_replaced`` is replaced.
    """
    own = [c for c in docs.columns if c != "n_replaced"]
    text = F.col(text_col)

    def pseudonym(value: Column) -> Column:
        out = None
        for kind, pattern in PATTERNS.items():
            hit, new = value.rlike(f"^(?:{pattern})$"), MAPPERS[kind](value, key)
            out = F.when(hit, new) if out is None else out.when(hit, new)
        return out.otherwise(value)

    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    # Most texts hold none of what every pattern needs and are passed through.
    cut = docs.withColumn("__found", F.when(text.rlike(NEEDED), found))
    cut = cut.withColumn("__new", F.transform("__found", pseudonym))
    gaps = F.split(text, CANDIDATE, -1)
    joined = F.array_join(F.zip_with(gaps, "__new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("__found", "__new"), lambda x: x["__found"] != x["__new"]))
    some = F.size("__found") > 0
    return cut.select(
        *[F.when(some, joined).otherwise(text).alias(c) if c == text_col else F.col(c) for c in own],
        F.when(some, changed).otherwise(0).alias("n_replaced"),
    )
