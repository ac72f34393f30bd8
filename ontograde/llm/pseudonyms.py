"""Personal data in texts replaced by pseudonyms of the same format.

Numbers and dates are validated (check digits, ranges, the calendar) and then permuted within the
set of valid values of their format by a keyed Feistel network. Equal values get equal pseudonyms in
every document, different values different ones, and the result still parses as what it was. Each
value is taken as a pair (left, right) of numbers below `a` and `b`; rounds add a keyed digest of one
half to the other, which is a permutation for any `a` and `b`. Email addresses have no such set of
values: their pseudonym is a keyed digest at a domain that can't exist.

Everything is computed within the row by Spark's own functions; no row leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_GAP = r"[\x20\u00A0\u202F\u2011./-]{0,3}"
#: Country codes of one and two digits; all others have three.
_CODES = "7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
#: International numbers: North American ones, those of countries where all have 9 or 10 digits (so that
#: digits that follow aren't taken in), and any others. An area code or a 0 may stand in brackets.
_ABROAD = (
    rf"(?<![\w+])\+(?:1{_GAP}(?:\(\d{{3}}\)|\d{{3}}){_GAP}\d{{3}}{_GAP}\d{{4}}"
    rf"|(?:3[134]|41|48|351)(?:{_GAP}\(0\))?(?:{_GAP}\d){{9}}|(?:7|44|52|57|9[01])(?:{_GAP}\(0\))?(?:{_GAP}\d){{10}}"
    rf"|(?:{_CODES}|[2-9]\d\d)(?=(?:[()]?{_GAP}[()]?\d){{6}})(?:{_GAP}\(\d{{1,5}}\))?(?:{_GAP}\d){{4,14}})(?!\d)"
)
#: What each kind of value looks like; where kinds overlap, the first counts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([./])\d{1,2}\1\d{4})(?![\d/-]|\.\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+?1[ .-]?)?(?:\([2-9]\d{2}\)\x20?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?!\d)"
             f"|{_ABROAD}",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]*\d)",
}


def _keyed(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A number below 2^60 from a digest of the key and one half."""
    digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), turn, half), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: Column, a: Column, b: Column, key: str, kind: str) -> Column:
    """The keyed permutation of the numbers from 0 to a * b - 1, for a column of them."""
    start = F.struct(F.floor(value / b).cast("long").alias("l"), F.pmod(value, b).cast("long").alias("r"))

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(s["l"] + _keyed(key, kind, i, s["r"]), a)).otherwise(s["l"]).alias("l"),
            F.when(even, s["r"]).otherwise(F.pmod(s["r"] + _keyed(key, kind, i, s["l"]), b)).alias("r"),
        )

    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(rounds, start, turn, lambda s: s["l"] * b + s["r"])


def _with(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(match: Column, digits: Column, digit: str = r"\d") -> Column:
    """`match` with its digits exchanged for others, as many, in order."""
    return F.array_join(F.zip_with(
        F.split(match, digit, -1), F.split(digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _number(digits: Column, low: int, length: int) -> Column:
    return F.substring(digits, low, length).cast("long")


def _filled(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _card(match: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit that makes them valid."""

    def valid(digits: Column) -> Column:
        size = F.length(digits) - 1
        b = F.pow(F.lit(10), F.ceil(size / 2)).cast("long")
        a = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
        body = F.lpad(permute(F.substring(digits, F.lit(1), size).cast("long"), a, b, key, "card").cast("string"),
                      size, F.lit("0"))
        return _with(body, lambda new: F.concat(new, F.element_at(F.filter(
            F.array(*[F.lit(str(d)) for d in range(10)]),
            lambda d: F.call_function("luhn_check", F.concat(new, d))), 1)))

    return _with(_digits(match), lambda d: F.when(
        F.call_function("luhn_check", d), _refill(match, valid(d))).otherwise(match))


def _phone(match: Column, key: str) -> Column:
    """The digits after the country code, which stays, as does a 0 in brackets. Numbers of the North
    American plan keep their kind: assigned area and exchange codes start with 2 to 9."""

    def moved(value: Column, area: int, first: int, exchanges: int) -> Column:
        """One of `area` area codes from `first` on, with one of `exchanges` exchange codes: those from
        200 on if there are 800 of them, else those from 0 on."""
        low, size = (200 if exchanges == 800 else 0), exchanges * 10000
        place = (_number(value, 1, 3) - first) * size + (_number(value, 4, 3) - low) * 10000 + _number(value, 7, 4)
        return _with(permute(place, _long(area), _long(size), key, "phone"), lambda v: F.concat(
            _filled(F.floor(v / size) + first, 3), _filled(F.floor(v / 10000) % exchanges + low, 3),
            _filled(v % 10000, 4)))

    def american(digits: Column) -> Column:
        own = F.substring(digits, -10, 10)
        return F.concat(
            F.substring(digits, F.lit(1), F.length(digits) - 10),
            F.when(own.rlike("^[01]"), moved(own, 200, 0, 1000)).when(own.rlike("^...[01]"), moved(own, 800, 200, 200))
            .otherwise(moved(own, 800, 200, 800)))

    def abroad(digits: Column) -> Column:
        code = F.regexp_extract(digits, rf"^(?:{_CODES}|\d\d\d)", 0)
        own = F.substring(digits, F.length(code) + 1, F.length(digits))
        size = F.length(own)
        a, b = (F.pow(F.lit(10), half).cast("long") for half in (F.floor(size / 2), F.ceil(size / 2)))
        return F.concat(code, F.lpad(permute(own.cast("long"), a, b, key, "phone").cast("string"), size, F.lit("0")))

    digits = F.regexp_replace(match, r"\(0\)|\D", "")
    return _with(digits, lambda d: _refill(
        match, F.when(match.rlike(r"^\+[^1]"), abroad(d)).otherwise(american(d)), r"(?!(?<=\()0\))\d"))


def _address(match: Column, key: str) -> Column:
    """The four parts of an internet address, each up to 255."""
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("long"))

    def new(p: Column) -> Column:
        value = ((p[0] * 256 + p[1]) * 256 + p[2]) * 256 + p[3]
        return _with(permute(value, _long(65536), _long(65536), key, "address"), lambda v: F.concat_ws(
            ".", F.floor(v / 16777216), F.floor(v / 65536) % 256, F.floor(v / 256) % 256, v % 256))

    return _with(parts, lambda p: F.when(F.array_max(p) <= 255, new(p)).otherwise(match))


def _social(match: Column, key: str) -> Column:
    """Area 001-899 without 666, group 01-99 and serial 0001-9999 of a social security number."""

    def new(d: Column) -> Column:
        area = _number(d, 1, 3)
        place = area - 1 - F.when(area > 666, 1).otherwise(0)
        value = (place * 99 + _number(d, 4, 2) - 1) * 9999 + _number(d, 6, 4) - 1

        def written(v: Column) -> Column:
            at = F.floor(v / (99 * 9999))
            return F.concat(_filled(at + 1 + F.when(at >= 665, 1).otherwise(0), 3),
                            _filled(F.floor(v / 9999) % 99 + 1, 2), _filled(v % 9999 + 1, 4))

        return _with(permute(value, _long(898 * 99), _long(9999), key, "social"), written)

    valid = match.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$")
    return F.when(valid, _refill(match, new(_digits(match)))).otherwise(match)


def _date(match: Column, key: str) -> Column:
    """Another day of the same year. Written with dots or slashes, the day comes first if that gives
    a date, else the month."""
    forms = ["yyyy-MM-dd", "d.M.yyyy", "M.d.yyyy"]
    plain = F.translate(match, "/", ".")
    days = F.array(*[F.try_to_timestamp(plain, F.lit(form)).cast("date") for form in forms])
    order = F.array(*[F.lit(i) for i in range(len(forms))])

    def new(choice: Column) -> Column:
        day = choice["day"]
        first = F.trunc(day, "year")
        leap = F.dayofyear(F.add_months(first, 12) - F.expr("interval 1 day")) == 366
        a, b = F.when(leap, _long(6)).otherwise(_long(5)), F.when(leap, _long(61)).otherwise(_long(73))
        moved = permute((F.dayofyear(day) - 1).cast("long"), a, b, key, "date")
        return _with(F.date_add(first, moved.cast("int")), lambda d: F.when(
            choice["form"] == 0, F.date_format(d, "yyyy-MM-dd")).otherwise(F.replace(
                F.when(choice["form"] == 1, F.date_format(d, "dd.MM.yyyy")).otherwise(F.date_format(d, "MM.dd.yyyy")),
                F.lit("."), F.regexp_extract(match, "[./]", 0))))

    choices = F.filter(F.zip_with(days, order, lambda d, f: F.struct(d.alias("day"), f.alias("form"))),
                       lambda c: c["day"].isNotNull())
    return F.coalesce(F.get(F.transform(choices, new), F.lit(0)), match)


def _email(match: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("/", F.lit(key), F.lit("email"), F.lower(match)), 256), 1, 16)
    return F.concat(F.lit("user-"), name, F.lit("@pseudonym.invalid"))


_NEW = {"email": _email, "date": _date, "address": _address, "social": _social, "phone": _phone, "card": _card}


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replaces personal data in each whole text and adds `n_replaced`, a map from each kind that
    occurs to the number of its values. All other columns are kept; null and empty texts stay.

    `key` decides the pseudonyms: the same key links values across runs, and only who knows it can
    undo them. Numbers that look like a kind but aren't valid stay as they are and aren't counted, and
    so do phone numbers of other countries than North America's without a plus sign and country code.
    """
    email, *numbers = PATTERNS.values()
    whole = f"{email}|(?=[0-9(+])(?:{'|'.join(numbers)})"
    own = [F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    text = F.col(f"`{text_col}`").cast("string")

    def replaced(match: Column) -> Column:
        new = F.lit(None).cast("struct<kind:string,value:string>")
        for kind, form in reversed(PATTERNS.items()):
            new = F.when(match.rlike(f"^(?:{form})$"), F.struct(
                F.lit(kind).alias("kind"), _NEW[kind](match, key).alias("value"))).otherwise(new)
        return _with(new, lambda n: F.struct(
            F.when(n["value"] != match, n["kind"]).alias("kind"), F.coalesce(n["value"], match).alias("value")))

    found = docs.select(*own, F.when(
        text.rlike("[0-9@]") & text.rlike(whole), F.transform(F.regexp_extract_all(text, F.lit(whole), F.lit(0)), replaced)).alias("__new"))
    clean = F.when(F.col("__new").isNull(), text).otherwise(F.array_join(F.zip_with(
        F.split(text, whole, -1), F.col("__new"), lambda gap, n: F.concat(gap, F.coalesce(n["value"], F.lit("")))), ""))
    counts = F.map_from_entries(F.filter(F.transform(
        F.array(*map(F.lit, PATTERNS)),
        lambda kind: F.struct(kind, F.size(F.filter("__new", lambda n: n["kind"] == kind)).cast("long").alias("n"))),
        lambda entry: entry["n"] > 0))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"`{c}`")
                          for c in docs.columns if c != "n_replaced"], counts.alias("n_replaced"))
