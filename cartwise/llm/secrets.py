"""Find credentials in whole texts, and link the parts of multipart ones.

Some strings are secrets by their form alone.  Others, such as a user name, a
bare random key or a service address, mean something only next to the rest of
a credential.  These weak candidates are reported when the parts that complete
them lie in the same scope, a distance within one text.

Everything runs on Spark's own functions.  Texts are read once into the
lengths of their matches; places, links and results come from joins and
windows over those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import materialize

#: Pattern of each kind, in the order in which kinds are listed where spans start together.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "login": r"""(?i)\b(user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/])(?=[+/0-9a-z]*[A-Z])(?=[+/0-9A-Z]*[a-z])(?=[+/A-Za-z]*[0-9])[A-Za-z0-9+/]{32,}",
    "endpoint": r"https?://[A-Za-z0-9.-]+(:[0-9]+)?",
}
KINDS = list(PATTERNS)
SHORTEST_VALUE = 6
#: Which weak kinds need which parts nearby, and the kinds that count as each part.
NEEDS = {"login": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}
PARTS = {"identifier": ["access", "login"], "secret": ["assign", "key"]}
SCOPE = 300


def matches(kind: str) -> Column:
    """All matches of a kind: the length of the text before each since the last, its own and its value's."""
    text, pattern = F.col("text"), F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else found
    rows = F.transform(
        F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), found.alias("match"), values.alias("value")),
        lambda x: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["match"]).alias("length"),
            F.char_length(x["value"]).alias("value"),
        ),
    )
    return F.when(text.rlike(PATTERNS[kind]), F.filter(rows, lambda x: x["length"].isNotNull())).otherwise(F.array())


def linked(spans: DataFrame) -> DataFrame:
    """The weak candidates whose missing parts lie within the scope.

    Texts are cut into stretches as long as the scope.  Spans lie in all
    stretches from their start to their end, so a part near enough shares one
    with the candidate or lies in a neighbour.  Of each stretch only the
    outermost places of each part matter, which keeps the join linear however
    many candidates a text holds.
    """
    number = lambda names: [KINDS.index(name) for name in names]
    stretches = F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))
    placed = spans.withColumn("stretch", F.explode(stretches))
    result = None
    for kind, needed in NEEDS.items():
        weak = spans.where(F.col("kind") == KINDS.index(kind))
        for part in needed:
            near = (
                placed.where(F.col("kind").isin(number(PARTS[part])))
                .groupBy("row", "stretch")
                .agg(F.min("start").alias("first"), F.max("end").alias("last"))
                .select("row", "first", "last", F.explode(F.expr("sequence(stretch - 1, stretch + 1)")).alias("stretch"))
                .alias("near")
            )
            # A long candidate may meet its parts in different stretches, so it is one row again after each join.
            weak = weak.withColumn("stretch", F.explode(stretches)).alias("weak").join(
                near,
                F.expr("weak.row = near.row and weak.stretch = near.stretch")
                & (F.col("near.last") >= F.col("weak.start") - SCOPE)
                & (F.col("near.first") <= F.col("weak.end") + SCOPE),
                "left_semi",
            )
            weak = weak.drop("stretch").dropDuplicates(["row", "start"])
        result = weak if result is None else result.union(weak)
    return result


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text, strong ones and linked weak ones.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text, to tell rows that
    share an id apart) and ``spans``, an array of ``start``, ``kind`` (place in
    ``KINDS``) and ``end`` in code points, end exclusive, ordered by start and
    kind; one row per input row.  Spans of different kinds may overlap.  Null
    and empty texts hold none.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        F.concat(*[matches(kind) for kind in KINDS]).alias("matches"),
    )
    rows = materialize(rows, "matches")
    before = Window.partitionBy("row", "kind").orderBy("place")
    spans = (
        rows.select("row", F.posexplode("matches").alias("place", "match"))
        .select("row", "place", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
        .withColumn("start", F.col("end") - F.col("length"))
        .where((F.col("kind") != KINDS.index("assign")) | (F.col("value") >= SHORTEST_VALUE))
        .select("row", "kind", "start", "end")
    )
    spans = materialize(spans, "spans")
    strong = spans.where(~F.col("kind").isin([KINDS.index(kind) for kind in NEEDS]))
    found = (
        strong.unionByName(linked(spans))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return rows.join(found, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping secrets become one.

    Keeps all rows and columns; ``n_chars`` follows the new text where it exists.
    """
    # A span that starts inside the reach of earlier ones adds nothing but its own end.
    merged = F.expr(
        """aggregate(spans, cast(array() as array<struct<start:bigint,end:bigint>>), (done, x) ->
             if(size(done) > 0 and x.start <= element_at(done, -1).end,
                concat(slice(done, 1, size(done) - 1),
                       array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, x.end) as end))),
                concat(done, array(struct(x.start as start, x.end as end)))))"""
    )
    found = find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select("doc_id", "text_hash", merged.alias("merged")).alias("found")
    same = F.expr("cast(docs.doc_id as bigint) <=> found.doc_id and xxhash64(docs.text) = found.text_hash")
    pieces = F.expr(
        """concat(
             transform(found.merged, (x, i) -> substring(
               docs.text, cast(if(i = 0, 0, found.merged[i - 1].end) as int) + 1,
               cast(x.start - if(i = 0, 0, found.merged[i - 1].end) as int))),
             array(substring(docs.text, cast(element_at(found.merged, -1).end as int) + 1)))"""
    )
    text = F.when(F.col("found.merged").isNull(), F.col("docs.text")).otherwise(F.array_join(pieces, mask))
    changed = {"text": text, "n_chars": F.char_length(text)}
    return (
        docs.alias("docs")
        .join(found, same, "left")
        .select(*[changed.get(f.name, F.col(f"docs.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])
    )
