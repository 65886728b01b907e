"""Format-preserving pseudonyms for personal data in texts.

Card numbers, social security and phone numbers, IP addresses, dates, e-mail
addresses and secrets are replaced by others of the same form. A keyed Feistel
network permutes the values that a form allows, so equal values get equal
pseudonyms in all documents and different values never share one. Numbers that
only look like one of these, by their check digit or the calendar, are left alone.

All of it is column expressions. A value is a list of digits, each with the number
of values it can take. The network splits the list in two halves and, round by
round, adds to each half's digits numbers that are hashed from the other half and
the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readframe.llm.batches import new_name

ROUNDS = 8

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_DATES = "|".join(f"[12][0-9]{{3}}{m}[0-9]{{1,2}}{m}[0-9]{{1,2}}|[0-9]{{1,2}}{m}[0-9]{{1,2}}{m}[12][0-9]{{3}}" for m in ("-", "/", "[.]"))
# Only slashes tell a date with a two-digit year from a version or a range.
_SHORT_DATE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"
# What each kind of value looks like, in order of precedence.
PATTERNS = {
    "email": "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+[.][A-Za-z0-9.-]{1,189}(?<=[A-Za-z0-9-])",
    "cloud_key": "(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",
    "secret": "(?<=[=:][ \"']{0,3})(?<=(?i:password|passwd|token|secret|api_key|apikey)[ ]{0,2}[=:][ ]{0,2}[\"']?)[A-Za-z0-9+/_-]{8,}+",
    "ip": f"(?<![0-9.])(?:{_BYTE}[.]){{3}}{_BYTE}(?![.]?[0-9])",
    "date": f"(?<![0-9./-])(?:{_DATES}|{_SHORT_DATE})(?![0-9]|[-/.][0-9])",
    "ssn": "(?<![0-9-])(?<![0-9] )(?!000|666|9)[0-9]{3}(?:-(?!00)[0-9]{2}-| (?!00)[0-9]{2} )(?!0000)[0-9]{4}(?![ -]?[0-9])",
    # Brackets or +1 mark a phone number whatever its digits; without them, codes must begin with 2 to 9.
    "phone": "(?<![0-9+])(?:(?:[+]?1[ .-]?)?(?:[(][0-9]{3}[)][ ]?[0-9]{3}|[2-9][0-9]{2}[ .-][2-9][0-9]{2})|[+]1[ .-]?[0-9]{3}[ .-][0-9]{3})[ .-][0-9]{4}(?![0-9])"
    "|(?<![0-9+])[+][1-9](?:[ .-]?[0-9]){7,14}(?![0-9])",
    "card": "(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """The input with personal data in ``text_col`` replaced, and ``n_replaced``, how many values were.

    Everything else in the text stays as it is, to the byte. A null text stays
    null, with 0 replaced. Repeated rows are treated alike. An input column named
    as ``count_col`` is replaced.

    What keeps its value: a card's first digit (its check digit is set anew), a
    phone number's country code, an e-mail address's domain, a date's year, and
    the AKIA of a cloud key. Dates such as 03/04/2020 are read month first unless
    only day first is possible. A date with a one-digit day or month is written
    without leading zeros.
    """
    docs, text = docs.drop(count_col), F.col(text_col)
    found_col = new_name(docs, "found")
    old = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    found = F.struct(
        F.split(text, ANY, -1).alias("between"),
        F.transform(old, lambda value: F.struct(value.alias("old"), _pseudonym(value, key).alias("new"))).alias("values"),
    )
    # Most texts have nothing to replace and are left after one look.
    docs = docs.withColumn(found_col, F.when(text.rlike("[0-9@=:]") & text.rlike(ANY), found))
    between, values = F.col(found_col)["between"], F.col(found_col)["values"]
    joined = F.array_join(F.zip_with(between, values, lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    changed = F.size(F.filter(values, lambda v: v["old"] != v["new"]))
    return docs.withColumns({text_col: F.coalesce(joined, text), count_col: F.when(values.isNull(), 0).otherwise(changed)}).drop(found_col)


def _pseudonym(value: Column, key: str) -> Column:
    permuted = {
        "email": F.concat(_permuted_text(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1)),
        "cloud_key": _permuted_text(value, key, "cloud_key", F.lit(4)),
        "ip": _permuted_ip(value, key),
        "date": _permuted_date(value, key),
        "ssn": _laid_out(_permuted_text(_digits_of(value), key, "ssn"), value),
        "phone": _permuted_phone(value, key),
        "card": _permuted_card(value, key),
    }
    out = F
    for kind, new in permuted.items():
        out = out.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), new)
    return out.otherwise(_permuted_text(value, key, "secret"))


def feistel(digits: Column, key: str, kind: str | Column) -> Column:
    """Permutes lists of ``struct<v, n>``, where v is one of the n numbers from 0 on."""
    half = F.floor(F.size(digits) / 2).cast("int")
    start = F.struct(F.slice(digits, 1, half).alias("a"), F.slice(digits, half + 1, F.size(digits) - half).alias("b"))

    def turn(state: Column, number: Column) -> Column:
        other = F.array_join(F.transform(state["b"], lambda d: d["v"].cast("string")), ",")

        def add(d: Column, i: Column) -> Column:
            seen = F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), i.cast("string"), other)
            more = F.conv(F.substring(F.sha2(seen, 256), 1, 12), 16, 10).cast("bigint")
            return F.struct(((d["v"] + more) % d["n"]).cast("int").alias("v"), d["n"].alias("n"))

        return F.struct(state["b"].alias("a"), F.transform(state["a"], add).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _digit(v: Column, n: Column | int) -> Column:
    return F.struct(v.cast("int").alias("v"), (n if isinstance(n, Column) else F.lit(n)).cast("int").alias("n"))


def _permuted_text(value: Column, key: str, kind: str, fixed: Column | None = None) -> Column:
    """Letters and digits become others of their kind; other characters stay.

    The first ``fixed`` characters stay as well.
    """
    chars = F.filter(F.split(value, ""), lambda c: c != "")

    def first(c: Column) -> Column:
        return F.when(c.between("0", "9"), ord("0")).when(c.between("a", "z"), ord("a")).when(c.between("A", "Z"), ord("A")).otherwise(F.ascii(c))

    def count(c: Column, i: Column) -> Column:
        free = F.when(c.between("0", "9"), 10).when(c.between("a", "z") | c.between("A", "Z"), 26).otherwise(1)
        return free if fixed is None else F.when(i < fixed, 1).otherwise(free)

    def base(c: Column, i: Column) -> Column:
        return first(c) if fixed is None else F.when(i < fixed, F.ascii(c)).otherwise(first(c))

    digits = F.transform(chars, lambda c, i: _digit(F.ascii(c) - base(c, i), count(c, i)))
    bases = F.transform(chars, base)
    return F.array_join(F.zip_with(bases, feistel(digits, key, kind), lambda b, d: F.char(b + d["v"])), "")


def _digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _laid_out(digits: Column, value: Column) -> Column:
    """The value with its digits replaced by others, one by one; what stands between them stays."""
    new = F.filter(F.split(digits, ""), lambda c: c != "")
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    start = F.struct(F.lit(0).alias("i"), F.lit("").alias("s"))

    def add(state: Column, c: Column) -> Column:
        digit = F.struct((state["i"] + 1).alias("i"), F.concat(state["s"], F.get(new, state["i"])).alias("s"))
        return F.when(c.between("0", "9"), digit).otherwise(F.struct(state["i"].alias("i"), F.concat(state["s"], c).alias("s")))

    return F.aggregate(chars, start, add, lambda state: state["s"])


def _permuted_phone(value: Column, key: str) -> Column:
    """The digits alone are permuted, so a number is the same in every layout, with and without +1.

    Area and exchange codes of North American numbers that begin with 2 to 9 go on doing
    so, and so do those with 0 or 1: a number is found again in its new form.
    """
    national = F.regexp_extract(value, r"^(?:[+]?1[ .-]?)?(\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4})$", 1)
    chars = F.filter(F.split(_digits_of(national), ""), lambda c: c != "")

    def base(c: Column, i: Column) -> Column:
        return F.when(i.isin(0, 3) & (c >= "2"), ord("2")).otherwise(ord("0"))

    def count(c: Column, i: Column) -> Column:
        return F.when(i.isin(0, 3), F.when(c >= "2", 8).otherwise(2)).otherwise(10)

    digits = F.transform(chars, lambda c, i: _digit(F.ascii(c) - base(c, i), count(c, i)))
    local = F.array_join(F.zip_with(F.transform(chars, base), feistel(digits, key, "phone"), lambda b, d: F.char(b + d["v"])), "")
    code = F.substring(value, F.lit(1), F.length(value) - F.length(national))
    abroad = _laid_out(_permuted_text(_digits_of(value), key, "phone", F.lit(2)), value)
    return F.when(national != "", F.concat(code, _laid_out(local, national))).otherwise(abroad)


def _permuted_ip(value: Column, key: str) -> Column:
    numbers = F.transform(F.split(value, r"\."), lambda x: _digit(x, 256))
    return F.array_join(F.transform(feistel(numbers, key, "ip"), lambda d: d["v"].cast("string")), ".")


def _permuted_card(value: Column, key: str) -> Column:
    """Numbers with a right check digit; others stay."""
    plain = F.regexp_replace(value, "[ -]", "")
    body = _permuted_text(F.substring(plain, F.lit(1), F.length(plain) - 1), key, "card", F.lit(1))
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_luhn_sum(plain) % 10 == 0, _laid_out(F.concat(body, check.cast("string")), value)).otherwise(value)


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled and reduced by 9 over 9."""
    from_right = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    added = F.transform(from_right, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(added, F.lit(0), lambda s, x: s + x)


def _permuted_date(value: Column, key: str) -> Column:
    """Another day of the same year; what isn't a day of the calendar stays."""
    mark = F.regexp_extract(value, "[-/.]", 0)
    plain = F.regexp_replace(value, "[/.]", "-")
    # Two digits stand for a year from 1930 to 2029.
    short = plain.rlike("-[0-9]{1,2}-[0-9]{2}$") & ~value.rlike("^[0-9]{4}")
    century = F.when(plain.rlike("-[3-9][0-9]$"), "-19$1").otherwise("-20$1")
    plain = F.when(short, F.regexp_replace(plain, F.lit("-([0-9]{2})$"), century)).otherwise(plain)
    year_first = value.rlike("^[0-9]{4}")
    # Dots part day, month and year; other marks month, day and year, if that is a day at all.
    layouts = [("yyyy-MM-dd", year_first), ("dd-MM-yyyy", ~year_first & (mark == ".")), ("MM-dd-yyyy", ~year_first & (mark != ".")), ("dd-MM-yyyy", ~year_first & (mark != "."))]
    zeros = F.when(plain.rlike("(?<![0-9])[0-9](?![0-9])"), "(?<![0-9])0").otherwise("(?!)")
    out = value
    for layout, applies in reversed(layouts):
        # Single letters read one or two digits.
        day = F.try_to_timestamp(plain, F.lit(layout.replace("MM", "M").replace("dd", "d"))).cast("date")
        new = F.translate(F.regexp_replace(F.date_format(_other_day(day, key), layout), zeros, F.lit("")), "-", "|")
        new = F.when(short, F.regexp_replace(new, "[0-9]{2}([0-9]{2})$", "$1")).otherwise(new)
        out = F.when(applies & day.isNotNull(), F.replace(new, F.lit("|"), mark)).otherwise(out)
    return out


def _other_day(day: Column, key: str) -> Column:
    """A year has 73 * 5 days, a leap year 61 * 6: two digits for the network."""
    leap = F.dayofyear(F.make_date(F.year(day), F.lit(12), F.lit(31))) == 366
    low, high = F.when(leap, 61).otherwise(73), F.when(leap, 6).otherwise(5)
    number = F.dayofyear(day) - 1
    digits = feistel(F.array(_digit(number % low, low), _digit(F.floor(number / low), high)), key, F.year(day).cast("string"))
    return F.aggregate(F.array(digits), F.trunc(day, "year").cast("date"), lambda first, d: F.date_add(first, F.get(d, F.lit(0))["v"] + low * F.get(d, F.lit(1))["v"]))
