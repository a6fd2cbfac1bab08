"""Removal of boilerplate lines: recurring line templates found by a fixed-depth tree.

A line descends a tree by its token count and its leading tokens, with
digits masked.  In a leaf, the rest of the line is cut into a fixed number
of pieces (single tokens in short lines).  Pieces that recur in the leaf are
constant, the others are variable fields; constants and fields together are
the line's template.  A template that recurs across unlike documents is
boilerplate.

Copies of one document share all their lines without any of them being
boilerplate.  A line therefore has signatures, the smallest leaves among its
text's other lines under several orders.  Texts that share a signature may be
copies, and only one of them leads.  A text that leads in half of the orders
is unlike the others, and a template is boilerplate if enough such texts hold
it, however many copies there are.  A footer of several lines is shared too,
but it seldom gives the smallest leaf in most of the orders.  In a small group
it may do so for a few texts; there, leading in a quarter of the orders is
enough if most of the texts do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.storage import stored

LEADING = 3
PIECES = 8
MIN_DOCUMENTS = 10
MIN_PARTLY = 0.7
MIN_CONSTANT = 0.5
ORDERS = 8


def _masks() -> list[int]:
    """Numbers to combine with a leaf by exclusive or: each order begins in another eighth of the leaves."""
    mixed = [(k << 61) | (k * 0x9E3779B97F4A7C15 % 2**64 >> 3) for k in range(ORDERS)]
    return [m - 2**64 if m >= 2**63 else m for m in mixed]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]+", "0")


def _leaf(line: Column) -> Column:
    """Hash of the token count and the leading tokens; null for a blank line."""
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(line != "", F.xxhash64(spaces, _masked(F.substring_index(line, " ", LEADING))))


def _pieces(tokens: Column) -> Column:
    """Hashes of the tokens after the leading ones, in ``PIECES`` even runs; an empty run has none."""
    rest = F.size(tokens) - LEADING
    edge = [LEADING + F.floor(rest * k / PIECES).cast("int") for k in range(PIECES + 1)]
    runs = [
        F.when(edge[k + 1] > edge[k], F.hash(F.array_join(F.slice(tokens, edge[k] + 1, edge[k + 1] - edge[k]), " ")))
        for k in range(PIECES)
    ]
    return F.when(rest > 0, F.array(*runs)).otherwise(F.array(*[F.lit(None).cast("int")] * PIECES))


def _ordered(held: Column, mask: int) -> Column:
    """The leaves of a text's lines, changed so that their natural order is the one that ``mask`` stands for."""
    return F.transform(held, lambda x: x["leaf"].bitwiseXOR(F.lit(mask)))


def _recurring(rows: DataFrame, *keys: str) -> DataFrame:
    """Keys found in enough distinct texts."""
    texts = rows.select(*keys, "text_hash").distinct().groupBy(*keys).agg(F.count("*").alias("texts"))
    return texts.filter(F.col("texts") >= MIN_DOCUMENTS).select(*keys)


def _boilerplate(rows: DataFrame, *keys: str) -> DataFrame:
    """Keys found in enough texts that are unlike each other."""
    # The text's own hash comes last, so that each text leads at least once and is counted.
    signatures = F.concat("signatures", F.array("text_hash"))
    each = rows.select(*keys, "text_hash", F.posexplode(signatures).alias("order", "signature"))
    leaders = each.groupBy(*keys, "order", "signature").agg(F.min("text_hash").alias("text_hash"))
    texts = leaders.groupBy(*keys, "text_hash").agg((F.count("*") - 1).alias("led"))
    total = texts.groupBy(*keys).agg(
        F.count("*").alias("texts"),
        F.count_if(F.col("led") >= ORDERS / 2).alias("unlike"),
        F.count_if(F.col("led") >= ORDERS / 4).alias("partly"),
    )
    share = F.col("partly") >= F.greatest(F.lit(MIN_DOCUMENTS), F.col("texts") * MIN_PARTLY)
    return total.filter((F.col("unlike") >= MIN_DOCUMENTS) | share).select(*keys)


def boilerplate_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Positions of boilerplate lines: ``text_hash`` of a text and an array ``dropped`` of line numbers from 0."""
    held = F.transform(
        F.transform(_lines(F.col(text)), F.rtrim),
        lambda line, i: F.struct(i.alias("line"), _leaf(line).alias("leaf"), line.alias("body")),
    )
    leaves = docs.filter(F.col(text).rlike("[^ \t-\r]")).select(F.xxhash64(text).alias("text_hash"), held.alias("held"))
    # The two smallest leaves of the text in each order: the signature of a line is the first that is not its own.
    masks = _masks()
    known = {f"known{k}": _ordered(F.col("held"), m) for k, m in enumerate(masks)}
    leaves = leaves.withColumns(known).withColumns({f"least{k}": F.array_min(f"known{k}") for k in range(ORDERS)})
    leaves = leaves.withColumns({f"next{k}": F.array_min(F.array_remove(f"known{k}", F.col(f"least{k}"))) for k in range(ORDERS)})
    ends = [f"{end}{k}" for k in range(ORDERS) for end in ("least", "next")]
    signatures = [
        F.when(F.col(f"least{k}") != F.col("leaf").bitwiseXOR(F.lit(m)), F.col(f"least{k}")).otherwise(F.coalesce(f"next{k}", F.lit(0)))
        for k, m in enumerate(masks)
    ]
    rows = leaves.select("text_hash", *ends, F.inline("held")).filter("leaf is not null")
    rows = rows.select("text_hash", "line", "leaf", "body", F.array(*signatures).alias("signatures"))
    # Few lines are in recurring leaves; only those are cut into pieces.
    recurring = rows.join(_recurring(rows, "leaf"), "leaf")
    pieces = F.transform(F.array(F.split(_masked(F.col("body")), " ")), _pieces)[0]
    lines = stored(recurring.select("text_hash", "line", "leaf", "signatures", pieces.alias("pieces")), "line-leaves")

    parts = lines.select("text_hash", "line", "leaf", "signatures", F.posexplode("pieces").alias("place", "piece"))
    constant = _recurring(parts.filter(F.col("piece").isNotNull()), "leaf", "place", "piece")
    marked = parts.join(constant.withColumn("constant", F.lit(True)), ["leaf", "place", "piece"], "left")
    templates = marked.groupBy("text_hash", "line", "leaf", "signatures").agg(
        F.array_sort(F.collect_set(F.when(F.col("constant"), F.struct("place", "piece")))).alias("constants"),
        # Copies of a text meet here, so places are counted once.
        F.size(F.collect_set(F.when(F.col("piece").isNotNull(), F.col("place")))).alias("filled"),
    )
    templates = templates.filter(F.size("constants") >= MIN_CONSTANT * F.col("filled"))
    templates = stored(
        templates.select("text_hash", "line", "signatures", F.xxhash64("leaf", "constants").alias("template")), "line-templates"
    )
    dropped = templates.join(_boilerplate(templates, "template"), "template")
    return dropped.groupBy("text_hash").agg(F.collect_set("line").alias("dropped"))


def without_boilerplate(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and a new column ``n_dropped_lines``.

    A document made of nothing but boilerplate keeps its text, so no
    document is lost here.  Null, empty and blank texts are unchanged.  A
    column already named ``n_dropped_lines`` is replaced.
    """
    found = boilerplate_lines(docs, text).select(F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped"))
    columns = [F.col("__row")[c].alias(c) for c in docs.columns if c not in (text, "n_dropped_lines")]
    joined = docs.select(F.struct("*").alias("__row"), F.xxhash64(text).alias("__hash")).join(found, "__hash", "left")
    body = F.col("__row")[text]
    rest = F.array_join(F.filter(_lines(body), lambda line, i: ~F.array_contains(F.col("__dropped"), i)), "\n")
    cut = joined.withColumn("__rest", F.when(F.col("__dropped").isNotNull(), rest))
    some = F.col("__rest").rlike("[^ \t-\r]")
    out = cut.select(
        *columns,
        F.when(some, F.col("__rest")).otherwise(body).alias(text),
        F.when(some, F.size("__dropped")).otherwise(0).alias("n_dropped_lines"),
    )
    return out.select(*[c for c in docs.columns if c != "n_dropped_lines"], "n_dropped_lines")
