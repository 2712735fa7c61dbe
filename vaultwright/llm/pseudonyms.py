"""Format-preserving pseudonyms for personal data, with DataFrame functions only.

A keyed Feistel network permutes each kind of value within its own format: a
card number becomes another valid card number, a date another date. Equal
values get equal pseudonyms in every document, so they stay linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwright.llm.frames import carried, inner_name, restored

ROUNDS = 8
#: Where a match may begin and end: not inside a longer word or number.
BEFORE, AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
#: A decimal number whose ten or so digits would read as a phone number.
DECIMAL = r"(?:(?<=[0-9]\.)[0-9]{10}|1\.[0-9]{10}|[0-9]{10,11}\.[0-9])"
#: Brackets or marks tell a phone number; without them, area code and exchange must be valid ones.
PHONE = (r"(?<![\p{L}\p{N}+])(?!" + DECIMAL + r")(?:\+?1[ .-]?)?(?:(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
         r"|(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-]?[2-9][0-9]{2}[ .-]?[0-9]{4})" + AFTER)
CARD = BEFORE + r"(?:[0-9]{4}[ -]){3}[0-9]{1,7}" + AFTER + "|" + BEFORE + r"[0-9]{13,19}" + AFTER
ADDRESS = r"(?<![\p{L}\p{N}.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[\p{L}\p{N}])"
DATE = BEFORE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})" + AFTER
SECRET = BEFORE + r"(?:[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})" + AFTER
ANY = "|".join(f"(?:{p})" for p in (EMAIL, PHONE, DATE, ADDRESS, SECRET, CARD))

#: Characters that a pseudonym exchanges for others of the same group.
GROUPS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
          "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŒ"]
#: Dates from 1900-01-01 to 2099-12-31, as days: 17 * 4297.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)


def _hash(key: str, kind: str, round_: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), round_.cast("string"), other.cast("string")), 256)


def permute_number(value: Column, halves: tuple[int, int], key: str, kind: str) -> Column:
    """A keyed permutation of 0 .. halves[0] * halves[1] - 1 (each half up to 2^31)."""
    left, right = halves

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        mixed = F.conv(F.substring(_hash(key, kind, i, F.when(even, state["r"]).otherwise(state["l"])), 1, 15), 16, 10).cast("long")
        return F.struct(F.when(even, (state["l"] + mixed % left) % left).otherwise(state["l"]).alias("l"),
                        F.when(even, state["r"]).otherwise((state["r"] + mixed % right) % right).alias("r"))

    start = F.struct(F.floor(value / F.lit(right)).cast("long").alias("l"), (value % right).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * right + s["r"])


def permute_text(value: Column, key: str, kind: str, groups: list[str] = GROUPS) -> Column:
    """Exchange each character for one of its own group; others stay. One half sets the other's shifts."""
    half = F.ceil(F.length(value) / 2).cast("int")

    def shifted(part: Column, digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int") + F.floor(i / 16).cast("int")
            out = c
            for g in groups:
                at = F.instr(F.lit(g), c)
                out = F.when(at > 0, F.substring(F.lit(g), (at - 1 + by) % len(g) + 1, F.lit(1))).otherwise(out)
            return out
        return F.array_join(F.transform(F.split(part, ""), one), "")

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        moved = shifted(F.when(even, state["l"]).otherwise(state["r"]),
                        _hash(key, kind, i, F.when(even, state["r"]).otherwise(state["l"])))
        return F.struct(F.when(even, moved).otherwise(state["l"]).alias("l"), F.when(even, state["r"]).otherwise(moved).alias("r"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("l"), F.substring(value, half + 1, F.length(value)).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(format_: Column, digits: Column) -> Column:
    """The text ``format_`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(format_, ""), start, lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))), lambda s: s["text"])


def _card(value: Column, key: str) -> Column:
    """Permutes all digits but the last, which is set so that the checksum holds again."""
    digits = _digits(value)
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card", GROUPS[:1])
    check = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                     lambda whole: F.call_function("luhn_check", whole))
    return _refill(value, F.element_at(check, 1))


def _phone(value: Column, key: str) -> Column:
    """Permutes the ten digits after the country code."""
    digits = _digits(value)
    ten = permute_number(F.substring(digits, -10, 10).cast("long"), (100_000, 100_000), key, "phone")
    return _refill(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), F.lpad(ten.cast("string"), 10, "0")))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    new = permute_number(number, (1 << 16, 1 << 16), key, "address")
    return F.concat_ws(".", *[(F.shiftright(new, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def _date_formats(value: Column) -> list[tuple[Column, str]]:
    """Slashed dates are day first, unless their second number can only be a day."""
    slashed, month_first = value.contains("/"), F.substring(value, 4, 2) > "12"
    return [(value.rlike("^[0-9]{4}-"), "yyyy-MM-dd"), (slashed & ~month_first, "dd/MM/yyyy"), (slashed & month_first, "MM/dd/yyyy"),
            (value.contains("."), "dd.MM.yyyy")]


def _day(value: Column) -> Column:
    """Days since the first supported date; null if the text is no such date."""
    day = F.lit(None).cast("date")
    for applies, pattern in _date_formats(value):
        day = F.when(applies, F.try_to_timestamp(value, F.lit(pattern)).cast("date")).otherwise(day)
    days = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    return F.when(days.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), days)


def _date(value: Column, key: str) -> Column:
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(_day(value), DAY_HALVES, key, "date").cast("int"))
    out = F.lit(None).cast("string")
    for applies, pattern in _date_formats(value):
        out = F.when(applies, F.date_format(moved, pattern)).otherwise(out)
    return out


def _kind(value: Column) -> Column:
    """What a match is, after validation; null if it only looks like personal data."""
    octets = F.split(value, r"\.")
    luhn = F.call_function("luhn_check", _digits(value))
    return (F.when(value.contains("@"), "email").when(value.rlike(f"^(?:{SECRET})$"), "secret")
            .when(value.rlike(f"^(?:{ADDRESS})$"), F.when(F.forall(octets, lambda o: o.cast("int") <= 255), "address"))
            .when(value.rlike("^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})$"), F.when(_day(value).isNotNull(), "date"))
            .when(value.rlike(f"^(?:{CARD})$"), F.when(F.length(_digits(value)).between(13, 19) & luhn, "card"))
            .when(value.rlike(f"^(?:{PHONE})$"), "phone"))


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if its kind is null."""
    name = F.substring_index(value, "@", 1)
    return F.coalesce(
        F.when(kind == "email", F.concat(permute_text(name, key, "email"), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(kind == "secret", permute_text(value, key, "secret", ["0123456789abcdef"]))
        .when(kind == "address", _address(value, key)).when(kind == "date", _date(value, key))
        .when(kind == "card", _card(value, key)).when(kind == "phone", _phone(value, key)), value)


def pseudonymise(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``df`` with personal data in ``text`` exchanged, and ``n_replaced``, how many values were.

    Covers e-mail names, North American phone numbers (parts joined by a space,
    dot, hyphen or nothing), card numbers with a valid checksum, IPv4 addresses,
    hexadecimal secrets and dates from 1900 to 2099, written year first with
    hyphens, day first with dots, or either day or month first with slashes.
    Everything between the values stays. Null and empty texts stay as they are, with 0.
    """
    name = inner_name(df, text)
    source = F.col(name)
    found = F.when(source.rlike("[0-9@]"), F.regexp_extract_all(source, F.lit(ANY), F.lit(0)))
    marked = carried(df).withColumn("found", F.transform(found, lambda v: F.struct(v.alias("value"), _kind(v).alias("kind"))))
    marked = marked.withColumn("new", F.when(F.size("found") > 0, F.transform(
        "found", lambda v: pseudonym(v["value"], v["kind"], key))))
    between = F.split(source, ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, F.col("new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter("found", lambda v: v["kind"].isNotNull()))
    done = (marked.withColumn("n_replaced", F.when(F.col("new").isNotNull(), changed).otherwise(0).cast("long"))
            .withColumn(name, F.when(F.col("new").isNotNull(), rebuilt).otherwise(source)))
    return restored(done, df, "n_replaced")
