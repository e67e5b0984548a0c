"""Removing boilerplate lines: a fixed-depth tree of line templates.

Lines are sorted into a tree by their number of tokens and their leading tokens,
where every token with a digit counts as a variable field. Below a leaf, lines
that agree in all constant tokens share a template. Lines may also differ in
fields without digits, such as names. So a leaf is split further, first by the
rarest token that looks constant in a line, which parts the templates of the leaf,
then by all tokens that are constant among the lines that are left together.

A template is boilerplate if it recurs in many documents that have little else
in common. Copies of one document share all their lines, so documents are counted
by their longest line, edited copies of which are one: a group of copies counts
about once, however large it is, and never outweighs other documents.
The line under test says nothing about the rest of its document: where it is the
longest itself, the second longest counts.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensura.llm.tables import join_groups, settle

FIELD = "<*>"
RUN, KEYS = 4, 8  # words in a run, and hashes of runs by which a line is known
COMMON, LARGE = 5, 10  # hashes that edited copies have in common, and lines of a family that is tested for them


def _words(line: Column) -> Column:
    # Most lines hold no blanks but spaces, and these are split without a regular expression.
    others = line.rlike(r"[\t\n\x0B\f\r]")
    return F.array_remove(F.when(others, F.split(line, r"[\x20\x09-\x0D]")).otherwise(F.split(line, " ")), "")


def _tokens(line: Column) -> Column:
    masked = F.transform(_words(line), lambda t: F.when(t.rlike("[0-9]"), FIELD).otherwise(t))
    return F.when(line.rlike("[0-9]"), masked).otherwise(_words(line))


def _longest_two(docs: DataFrame) -> DataFrame:
    """`docs` with the longest and the second longest line of each text; null where there is none."""
    sizes = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda x: F.struct(F.when(x.rlike(r"[^\x20\x09-\x0D]"), F.length(F.trim(x))).otherwise(0).alias("size"), x.alias("line")),
    )
    whole = docs.withColumn("sizes", sizes).withColumn("top", F.array_max("sizes"))
    others = F.filter("sizes", lambda x: (x["size"] > 0) & (x["line"] != F.col("top.line")))
    return whole.select(*docs.columns, F.col("top.line").alias("longest"), F.array_max(others)["line"].alias("second"))


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """One row per document and distinct line that has a token."""
    lines = F.array_distinct(F.split(F.coalesce("text", F.lit("")), "\n"))
    parsed = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line_hash"), _tokens(x).alias("tokens")))
    # All that belongs to the document is computed below the generator, not once a line,
    # and only hashes of the tokens leave it.
    hashed = F.transform(F.filter(parsed, lambda x: F.size(x["tokens"]) > 0), lambda x: F.struct(
        F.xxhash64(F.size(x["tokens"]), F.slice(x["tokens"], 1, depth)).alias("leaf"),
        F.xxhash64(x["tokens"]).alias("template"), x["line_hash"].alias("line_hash"),
    ))
    whole = _longest_two(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64("longest").alias("longest"),
        F.when(F.col("second").isNotNull(), F.xxhash64("second")).alias("second"), hashed.alias("hashed"),
    )
    # A document of one line is only told apart by that line.
    is_longest = (F.col("line_hash") == F.col("longest")) & F.col("second").isNotNull()
    # An inner generator would make Spark compute the whole array once more, to filter out empty ones.
    each = whole.select("doc_id", "text_hash", "longest", "second", F.inline_outer("hashed")).filter("line_hash IS NOT NULL")
    return each.select(
        "doc_id", "text_hash", F.when(is_longest, F.col("second")).otherwise(F.col("longest")).alias("body"),
        "leaf", "template", "line_hash",
    )


def _families(docs: DataFrame) -> DataFrame:
    """(body, family) of the lines by which documents are counted: edited copies of a line are one family.

    A line is known by the least hashes of its runs of words, of which an edit
    changes few. Its family is the one of these that most lines have. Edited copies
    also agree in most other hashes, while lines that merely share a sentence do not:
    a large family without `COMMON` hashes that a quarter of it holds is no family,
    and each of its lines is one of its own. Lines under three runs' length are left
    out: too little of them survives an edit.
    """
    line = _longest_two(docs.select("text")).select(F.explode(F.array("longest", "second")).alias("line")).filter("line IS NOT NULL")
    # Scripts of three bytes a letter mostly write no spaces: their letters are taken for words.
    is_dense = F.octet_length("line") > 2 * F.length("line")
    words = F.when(is_dense, F.split("line", "")).otherwise(F.split("line", r"[\x20\x09-\x0D]+"))
    words = line.select(F.xxhash64("line").alias("body"), words.alias("words"))
    runs = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, RUN)]))
    runs = F.slice(runs, 1, F.size("words") - (RUN - 1))
    keys = F.when(F.size("words") >= 3 * RUN, F.slice(F.sort_array(F.array_distinct(runs)), 1, KEYS))
    known = words.select("body", keys.alias("keys")).distinct()
    each = settle(known.select("body", F.explode_outer("keys").alias("key")).filter("key IS NOT NULL"), "line-keys")
    common = each.groupBy("key").agg(F.count("*").alias("held"), F.count("*").alias("size"))
    best = F.max(F.struct("held", "key"))["key"]
    found = join_groups(each, common, "key", "size", each.count()).groupBy("body").agg(best.alias("family"))
    found = settle(found, "families")
    large = found.groupBy("family").agg(F.count("*").alias("members"), F.count("*").alias("size")).filter(F.col("size") >= LARGE)
    large = settle(large, "large-families")
    held = each.join(join_groups(found, large, "family", "size", found.count()), "body")
    held = held.groupBy("family", "members", "key").agg(F.count("*").alias("n")).filter(4 * F.col("n") >= F.col("members"))
    close = held.groupBy("family").agg(F.count("*").alias("keys")).filter(F.col("keys") >= COMMON)
    loose = large.join(close, "family", "left_anti").select("family", F.lit(True).alias("loose"))
    return found.join(loose, "family", "left").select("body", F.when(F.col("loose"), F.col("body")).otherwise(F.col("family")).alias("family"))


def _recurring(lines: DataFrame, by: str, families: DataFrame, min_documents: int, min_variety: float) -> DataFrame:
    """The values of `by` that recur in many documents with little else in common.

    `lines` is read several times, so it should be a settled table.

    A family of documents counts once, however many edited copies it has. Documents
    without a family count if nearly all their texts differ in the longest other line.
    """
    often = lines.groupBy(by).agg(F.count_distinct("body").alias("bodies"), F.count("*").alias("size"))
    often = settle(often.filter(F.col("bodies") >= min_documents).select(by, "size"), "often")
    bodies = join_groups(lines, often, by, "size", lines.count()).groupBy(by, "body").agg(F.count_distinct("text_hash").alias("texts"))
    is_single = F.col("family").isNull()
    counts = bodies.join(families, "body", "left").groupBy(by).agg(
        F.count_distinct("family").alias("families"),
        F.count_if(is_single).alias("singles"),
        F.coalesce(F.sum(F.when(is_single, F.col("texts"))), F.lit(0)).alias("texts"),
    )
    singles = F.when(F.col("singles") >= min_variety * F.col("texts"), F.col("singles")).otherwise(0)
    return counts.filter(F.col("families") + singles >= min_documents).select(by)


def _split(lines: DataFrame, depth: int, prevailing: float, min_constant: float, by: str) -> DataFrame:
    """`lines` in finer leaves: by the rarest constant of each line (`anchor`) or by all of them (`shape`).

    A line's constants are the tokens after the first `depth` that its leaf holds
    most often at their places: at least a share of `min_constant`, and all others
    about as frequent. Lines without digit-free tokens enough are left out.
    """
    each = lines.select("leaf", "template", "n", F.posexplode("tokens").alias("at", "token"))
    each = each.filter((F.col("at") >= depth) & (F.col("token") != FIELD))
    each = settle(each.select("template", "n", "at", F.xxhash64("leaf", "at", "token").alias("place")), "places")
    common = each.groupBy("place").agg(F.sum("n").alias("held"), F.count("*").alias("size"))
    places = join_groups(each, common, "place", "size", each.count()).groupBy("template").agg(
        F.sort_array(F.collect_list(F.struct("held", "at", "place")), asc=False).alias("places")
    )
    least = F.greatest(F.lit(1), F.ceil(min_constant * (F.size("tokens") - depth))).cast("int")
    found = lines.join(places, "template").withColumn("least", F.get("places", least - 1)["held"]).filter("least is not null")
    constants = F.filter("places", lambda p: p["held"] >= prevailing * F.col("least"))
    leaf = F.array_min(constants)["place"] if by == "anchor" else F.xxhash64(F.sort_array(F.transform(constants, lambda p: p["place"])))
    return found.select(leaf.alias("leaf"), "template", "n", "tokens")


def recurring_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_variety: float = 0.8,
    depth: int = 3,
    prevailing: float = 0.7,
    min_constant: float = 0.6,
) -> DataFrame:
    """(doc_id, line_hash) of every line of `docs` whose template is boilerplate.

    A template is boilerplate if it occurs in at least `min_documents` documents
    whose longest other lines differ by more than edits. Where these lines are too
    short to tell, they must differ in at least `min_variety` of the texts. Lines
    of a leaf also share a template if they agree in a share of `min_constant` of
    the tokens after the first `depth`. A token is constant if it is at least
    `prevailing` times as frequent at its place as the others of that share. A leaf
    can hold any number of templates, among any number of other lines.
    """
    index = settle(_lines(docs, depth), "lines")
    families = settle(_families(docs), "families")
    exact = settle(_recurring(index, "template", families, min_documents, min_variety), "templates")

    # Leaves that recur although none of their exact templates does.
    rest = settle(index.join(exact, "template", "left_anti").drop("doc_id"), "other-lines")
    leaves = settle(_recurring(rest, "leaf", families, min_documents, min_variety), "leaves")
    # All lines of a template have the same tokens: one line of each is read again.
    templates = settle(
        rest.join(leaves, "leaf", "left_semi").groupBy("leaf", "template")
        .agg(F.count_distinct("body").alias("n"), F.min("line_hash").alias("line_hash")),
        "leaf-templates",
    )
    every = docs.select(F.explode(F.split("text", "\n")).alias("line")).withColumn("line_hash", F.xxhash64("line"))
    examples = every.join(templates, "line_hash", "left_semi").groupBy("line_hash").agg(F.min("line").alias("line"))
    lines = settle(
        templates.join(examples, "line_hash").select("leaf", "template", "n", _tokens(F.col("line")).alias("tokens")),
        "leaf-lines",
    )
    branches = settle(_split(lines, depth, prevailing, min_constant, "anchor"), "branches")
    shapes = settle(_split(branches, depth, prevailing, min_constant, "shape").select("template", F.col("leaf").alias("shape")), "shapes")
    shaped = settle(rest.join(shapes, "template").select("text_hash", "body", "shape"), "shaped-lines")
    recurring = _recurring(shaped, "shape", families, min_documents, min_variety)
    dropped = exact.union(shapes.join(recurring, "shape", "left_semi").select("template"))
    return index.join(dropped, "template").select("doc_id", "line_hash")


def drop_recurring_lines(docs: DataFrame, counts: bool = False, **options: float) -> DataFrame:
    """`docs` without the boilerplate lines of `text`; all other lines keep their order.

    With `counts`, the result is doc_id, text, n_lines and n_dropped. Every row
    stays, and a text whose lines are all boilerplate becomes empty. A null text
    stays null and has no lines. Lines without a token are never boilerplate.
    Repeated rows and rows without a doc_id are treated like any other.
    """
    lines = recurring_lines(docs.select("doc_id", "text"), **options)
    drops = lines.groupBy("doc_id").agg(F.collect_set("line_hash").alias("drops"))
    # Columns of `docs` travel in one struct: their names cannot clash with others here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.split("text", "\n").alias("lines"))
    joined = rows.join(drops, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    kept = F.filter("lines", lambda x: ~F.array_contains("drops", F.xxhash64(x)))
    parts = joined.withColumn("kept", F.when(F.col("drops").isNotNull(), kept))
    text = F.coalesce(F.array_join("kept", "\n"), F.col("row.text")).alias("text")
    if counts:
        n_lines = F.coalesce(F.size("lines"), F.lit(0))
        n_lines = F.when(F.col("lines").isNull(), 0).otherwise(n_lines).cast("bigint")
        n_kept = F.when(F.col("kept").isNull(), n_lines).otherwise(F.size("kept"))
        return parts.select("row.doc_id", text, n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"))
    return parts.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
