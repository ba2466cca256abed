"""Finding and masking personal data in text.

Regular expressions propose spans; checksums confirm them (Luhn for payment cards, modulus 97 for
bank accounts, number ranges for addresses); words nearby raise the score. E-mail addresses, IPs,
cards and phone numbers stay once confirmed. Account numbers need their checksum, and credentials,
which have none, are kept only if their form or the words before them support them. What follows ``password:`` or
``api_key=`` is a credential whatever characters it has, from six on.

Everything is built-in Spark functions on one row at a time: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.tables import read_table

# Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "credential")
MIN_SCORE = 0.5

# Characters of an account number by country, without spaces.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CM CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, each as long as its country's are, so that no word behind one is taken."""
    kinds = []
    for length, countries in _ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = f"(?: ?[A-Z0-9]{{{rest}}})" if rest else ""
        kinds.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


# What is assigned to a name such as password, up to the next space, quote, comma or semicolon: \x22 and \x27 are quotes.
_ASSIGNMENT = r"(?i:passwo?r?d|pwd|secret|token|api[_ -]?key|access[_ -]?key)[\x22\x27]? {0,2}[:=] {0,2}[\x22\x27]?"
_ASSIGNED = rf"(?<=[:=\x22\x27 ])(?<={_ASSIGNMENT})[^\s\x22\x27,;:=][^\s\x22\x27,;]{{4,}}[^\s\x22\x27,;.!?)]"

# Possessive repeats (++) match the same as greedy ones here and never recurse on long runs. Cards
# are whole runs of digits with single separators, so the look-around only skips runs of wrong length.
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _account_pattern(),
    "credential": rf"{_ASSIGNED}|(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{{16,}}+",
}
# What a text must hold before a pattern is tried on it.
_NEEDED = {"email": "contains(_text, '@')", "ip": "_text rlike '[0-9]\\\\.[0-9]'",
           "card": "_text rlike '[0-9][ 0-9-]{11}'", "phone": "_text rlike '[+][0-9]'",
           "iban": "_text rlike '[A-Z]{2}[0-9]{2}'",
           "credential": f"_text rlike '[A-Za-z0-9]{{16}}' or _text rlike r'{_ASSIGNMENT}'"}
# Score of a confirmed span, and words within 40 characters before it that add to the score.
_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.6, "iban": 0.8, "credential": 0.2}
_CONTEXT = {"email": "mail|contact|write", "ip": r"\\bip\\b|address|host|server", "card": "card|visa|credit|pay",
            "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank",
            "credential": "password|passwd|pwd|secret|token|api.?key|access.?key"}


def _luhn(digits: str) -> str:
    """SQL: whether the digits, doubled at every second place from the right, sum to a multiple of 10."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> if(i % 2 = 0, int(c),"
            " int(c) * 2 - if(int(c) > 4, 9, 0))), 0, (a, x) -> a + x) % 10 = 0")


def _mod97(account: str) -> str:
    """SQL: whether the account, first four characters last and letters as 10 to 35, leaves 1 by 97."""
    return (f"aggregate(split(concat(substr({account}, 5), left({account}, 4)), ''), 0, (a, c) ->"
            " if(c between '0' and '9', (a * 10 + ascii(c) - 48) % 97, (a * 100 + ascii(c) - 55) % 97)) = 1")


def _confirmed(kind: str) -> str:
    """SQL: whether the matched text ``m.found`` passes the checks of its kind."""
    digits = "regexp_replace(m.found, '[^0-9]', '')"
    return {
        "email": "true",
        "ip": "forall(split(m.found, '[.]'), p -> length(ltrim('0', p)) <= 3"
              " and int(concat('0', left(ltrim('0', p), 3))) <= 255)",
        "card": _luhn(digits),
        "phone": f"length({digits}) between 9 and 15",
        "iban": _mod97("replace(m.found, ' ', '')"),
        "credential": "true",
    }[kind]


def _folded(items: str, state: str, step: str, kind: str) -> str:
    """SQL: what ``step`` appends to ``a.out``, an array of ``kind``, for each item ``m`` in turn; ``a.s`` is its state.

    Results are gathered in blocks, so that time grows in proportion to the items and not with their square.
    """
    size = 256
    return (f"element_at(transform(array({items}), p -> aggregate(sequence(0, size(p) div {size}),"
            f" struct({state} as s, cast(array() as array<array<{kind}>>) as out),"
            f" (b, k) -> aggregate(slice(p, k * {size} + 1, {size}), struct(b.s as s, cast(array() as array<{kind}>) as out),"
            f" (a, m) -> {step}, x -> struct(x.s as s, concat(b.out, array(x.out)) as out)), b -> flatten(b.out))), 1)")


def _matches(kind: str) -> str:
    """SQL: the leftmost non-overlapping matches in ``_text`` with their offsets in code points and the 40
    characters before them.

    The text is split at the matches; the lengths of gaps and matches before one add up to its start.
    """
    pattern = "r'" + _PATTERNS[kind] + "'"
    pairs = (f"zip_with(regexp_extract_all(_text, {pattern}, 0), split(_text, {pattern}),"
             " (found, gap) -> struct(found, gap))")
    start = "a.s.at + length(m.gap)"
    step = (f"if(m.found is null, a, struct(struct({start} + length(m.found) as at,"
            " right(concat(a.s.tail, m.gap, m.found), 40) as tail) as s,"
            f" concat(a.out, array(struct(m.found as found, {start} as start, {start} + length(m.found) as end,"
            " right(concat(a.s.tail, m.gap), 40) as before))) as out))")
    return _folded(pairs, "struct(0 as at, '' as tail)", step, "struct<found: string, start: int, end: int, before: string>")


def _scored(kind: str) -> str:
    own = f"{_SCORE[kind]}D"
    if kind == "credential":
        own = "if(m.found rlike '^AKIA[A-Z0-9]{16}$', 0.8D, 0.2D)"
    return (f"transform(filter({_matches(kind)}, m -> {_confirmed(kind)}), m -> struct('{kind}' as kind,"
            f" m.start as start, m.end as end, least(1D, {own} + if(lower(m.before) rlike '{_CONTEXT[kind]}', 0.4D, 0D))"
            " as score))")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end, score) in the order of KINDS, then of start.

    Offsets count code points and the end is exclusive. Spans of different kinds may overlap. A NULL
    or empty text has no spans; other columns pass through, except that ``spans`` replaces one of that name.
    """
    others = [c for c in docs.columns if c not in ("text", "spans")]
    out = docs.select(F.struct(*others).alias("_row"), "text", F.coalesce(F.col("text"), F.lit("")).alias("_text"))
    none = "cast(array() as array<struct<kind: string, start: int, end: int, score: double>>)"
    for kind in KINDS:
        out = out.withColumn(f"_{kind}", F.expr(f"if({_NEEDED[kind]}, {_scored(kind)}, {none})"))
    found = F.concat(*[F.col(f"_{k}") for k in KINDS])
    passed = [F.col("_row")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c != "spans"]
    return out.select(*passed, F.filter(found, lambda s: s["score"] >= MIN_SCORE).alias("spans"))


def _masked() -> str:
    """SQL: ``text`` with its ``spans`` masked. The text is cut into blocks, so that no span is looked for from the start."""
    size = 4096
    between = (f"substr(array_join(slice(t, a.s div {size} + 1, m.start div {size} - a.s div {size} + 1), ''),"
               f" a.s % {size} + 1, m.start - a.s)")
    step = (f"struct(greatest(a.s, m.end) as s, if(m.start < a.s, a.out, concat(a.out, array(concat({between},"
            " '[', upper(m.kind), ']')))) as out)")
    ordered = "array_sort(transform(spans, s -> struct(s.start as start, s.end as end, s.kind as kind)))"
    return (f"if(size(spans) = 0, text, element_at(transform(array(regexp_extract_all(text, r'(?s).{{1,{size}}}', 0)), t ->"
            f" concat(array_join({_folded(ordered, '0', step, 'string')}, ''),"
            " substr(text, array_max(transform(spans, s -> s.end)) + 1))), 1))")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets; overlapping spans become one mask.

    A NULL text stays NULL; ``n_chars``, if there, follows the new text, and other columns stay as they are.
    """
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("_row"), "text"))
    found = found.select("_row", F.expr(_masked()).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans, and a digest of the common kinds."""
    docs = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = KINDS[:4]

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in base]
    digest = F.sha2(F.expr(listed(f"filter(spans, s -> s.kind in {base})")), 256)
    return docs.select("doc_id", *counts, digest.alias("base_sha256"), F.expr(listed("spans")).alias("spans"))
