"""Licences of files, from notices in their texts and from licence files above them.

An SPDX identifier in a file is taken as it stands. Otherwise each notice of the
file, and the whole text of a licence file, is compared on its own with templates
by the cosine of sparse TF-IDF vectors, and the best match counts. Files without
a licence of their own inherit the one of the nearest directory above them
that has a licence file. Everything is DataFrame operations: terms and
directories meet in equi-joins, on distinct notices and distinct directories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.storage import stored

#: Lines and sentences that take part in a notice.
NOTICE_LINE = "(?i)licen[sc]e|copyright|spdx|\\bpermission|\\bwarrant|redistribut|\\bA?L?GPL|\\bCC[ -]BY"

#: Where a text is cut into lines and sentences.
PIECE_END = "\\r?\\n|(?<=[.!?])[ \\t]+(?=\\p{Lu})"

#: Most pieces from one notice line to the next within a block, such as a licence header.
BLOCK_GAP = 10

#: An identifier or expression after the SPDX tag.
SPDX_TAG = (
    "(?i)SPDX-License-Identifier:[ \\t]*"
    "([(]*[a-z0-9][a-z0-9.+-]*[)]*(?:[ \\t]+(?:AND|OR|WITH)[ \\t]+[(]*[a-z0-9][a-z0-9.+-]*[)]*)*)"
)

#: Names of files whose whole text is a licence, any extension.
LICENSE_FILE = "(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"

#: Least cosine at which a notice counts as its nearest template.
LEAST_COSINE = 0.5

#: Words from which a template is a full text, and least cosine with one: all full texts share much wording.
FULL_TEXT_WORDS, LEAST_FULL_COSINE = 100, 0.9

#: Files of a directory from which it is dealt over several tasks.
HOT_FILES = 2_000

#: Most hot directories that are broadcast; more are joined by a shuffle.
BROADCAST_DIRECTORIES = 50_000

#: Spellings that are made equal before texts are compared.
SAME_WORDS = [
    ("\\bcreative commons\\b", "cc"),
    ("\\battribution\\b", "by"),
    ("\\bnon-?commercial\\b", "nc"),
    ("\\bshare-?alike\\b", "sa"),
    ("\\bno-?deriv(ative)?s\\b", "nd"),
    ("\\blibrary general public\\b", "librarygeneral public"),
    ("licence", "license"),
    ("(gpl[- ]?v?\\d(\\.\\d)?)\\+", "$1 or later"),
    ("v\\.? ?(?=\\d)", " "),
    ("(?<=\\d)\\.0(?![\\d.]*\\d)", ""),
]

#: Words that make another licence of a name, those that also do in full texts, and version numbers.
VARIANT, FULL_VARIANT, VERSION = "^(lesser|affero|librarygeneral|later|nc|sa|nd)$", "^(nc|sa|nd)$", "^\\d{1,2}(\\.\\d{1,2})*$"


def _terms(text: Column) -> Column:
    text = F.lower(text)
    for spelling, word in SAME_WORDS:
        text = F.regexp_replace(text, spelling, word)
    return F.filter(F.split(text, "[^\\p{L}\\p{N}.]+|\\.(?!\\p{N})|(?<!\\p{N})\\."), lambda t: t != "")


def _deciding(terms: Column, kind: str) -> Column:
    return F.array_distinct(F.filter(terms, lambda t: t.rlike(kind)))


def match_templates(notices: DataFrame, templates: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(notice, license, cosine, full)`` for the distinct texts in ``notices`` near a template.

    ``templates`` has ``license`` and ``text``, one row or more per licence.
    A term weighs by its count and by how few templates have it; terms of no
    template weigh most. A short template counts only if the notice has its
    version numbers and just its variant words (Lesser, Affero, later and the
    like). Full texts (``full``) come before short ones, then the nearest, then
    the first licence by name.
    """
    templates = templates.where("license is not null and text is not null").distinct()
    templates = templates.select(F.xxhash64("license", "text").alias("number"), "license", _terms(F.col("text")).alias("terms"))
    kinds = templates.select(
        "number",
        "license",
        (F.size("terms") >= FULL_TEXT_WORDS).alias("full"),
        _deciding(F.col("terms"), VARIANT).alias("variants"),
        _deciding(F.col("terms"), VERSION).alias("versions"),
    )
    counts = templates.select("number", F.explode("terms").alias("term")).groupBy("number", "term").agg(F.count("*").alias("times"))
    total = F.lit(templates.count())  # templates are a few hundred texts at most
    spread = F.broadcast(counts.groupBy("term").agg(F.count("*").alias("templates")))
    weight = 1 + F.log((total + 1) / (F.coalesce("templates", F.lit(0)) + 1))
    weighed = counts.join(spread, "term").withColumn("weight", F.col("times") * weight)
    lengths = weighed.groupBy("number").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    # Weights over their template's length, so that the products below sum up to cosines.
    weighed = F.broadcast(weighed.join(lengths, "number").select("number", "term", (F.col("weight") / F.col("length")).alias("share")))

    own = notices.select("notice").where("notice is not null").distinct()
    own = own.select(F.sha2("notice", 256).alias("key"), "notice", _terms(F.col("notice")).alias("terms"))
    has = own.select(
        "key", "notice", _deciding(F.col("terms"), VARIANT).alias("own_variants"), _deciding(F.col("terms"), VERSION).alias("own_versions")
    )
    own = own.select("key", F.explode("terms").alias("term")).groupBy("key", "term").agg(F.count("*").alias("times"))
    own = own.join(spread, "term", "left").select("key", "term", (F.col("times") * weight).alias("own_weight"))
    norms = own.groupBy("key").agg(F.sqrt(F.sum(F.col("own_weight") ** 2)).alias("norm"))
    near = own.join(weighed, "term").groupBy("key", "number").agg(F.sum(F.col("own_weight") * F.col("share")).alias("product"))
    near = near.join(norms, "key").withColumn("cosine", F.col("product") / F.col("norm")).where(F.col("cosine") >= least_cosine)
    near = near.join(F.broadcast(kinds), "number").join(has, "key")
    same = (F.size(F.array_except("versions", "own_versions")) == 0) & (
        F.size(F.array_except("variants", "own_variants")) + F.size(F.array_except("own_variants", "variants")) == 0
    )
    parts = [F.array_sort(_deciding(F.col(name), FULL_VARIANT)) for name in ("variants", "own_variants")]
    same_text = (F.col("cosine") >= LEAST_FULL_COSINE) & (parts[0] == parts[1])
    near = near.where(F.when(F.col("full"), same_text).otherwise(same))
    best = F.min_by(F.struct("license", "cosine", "full"), F.struct(~F.col("full"), -F.round("cosine", 9), F.col("license")))
    return near.groupBy("notice").agg(best.alias("best")).select("notice", "best.*")


def _notices(text: Column, is_license: Column) -> Column:
    """Texts of a file that may each be a notice; null if there are none.

    Every line or sentence with a word of notices, alone and with the one before
    or after it, and every block of such lines; of a licence file the whole text too.
    """
    pieces = F.split(text, PIECE_END)

    def some(pieces: Column) -> Column:
        at = F.filter(F.sequence(F.lit(1), F.size(pieces)), lambda k: F.get(pieces, k - 1).rlike(NOTICE_LINE))

        def of(at: Column) -> Column:
            def cut(first: Column, last: Column) -> Column:
                first = F.greatest(first, F.lit(1))
                return F.array_join(F.slice(pieces, first, last - first + 1), "\n")

            begins = F.filter(at, lambda k, n: (n == 0) | (k - F.get(at, n - 1) > BLOCK_GAP))
            ends = F.filter(at, lambda k, n: F.coalesce(F.get(at, n + 1) - k > BLOCK_GAP, F.lit(True)))
            return F.concat(
                F.transform(at, lambda k: cut(k, k)),
                F.transform(at, lambda k: cut(k - 1, k)),
                F.transform(at, lambda k: cut(k, k + 1)),
                F.zip_with(begins, ends, lambda first, last: cut(first, last + 1)),
            )

        return F.get(F.transform(F.array(at), of), 0)

    found = F.get(F.transform(F.array(pieces), some), 0)
    whole = F.when(is_license, F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.when(is_license | text.rlike(NOTICE_LINE), F.array_distinct(F.concat(found, whole)))


def _declared(text: Column) -> Column:
    """The SPDX expressions of a text, all of which hold; null if there are none."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)))
    joined = F.transform(found, lambda e: F.when((F.size(found) > 1) & e.rlike("(?i) OR "), F.concat(F.lit("("), e, F.lit(")"))).otherwise(e))
    return F.when(text.contains("SPDX") | text.contains("spdx"), F.nullif(F.array_join(joined, " AND "), F.lit("")))


def scan_licenses(files: DataFrame, templates: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(path, license, cosine, found_in)`` for every row of ``files`` (``path``, ``text``).

    ``found_in`` is the file itself for a notice of its own, the directory of
    the licence file for an inherited licence (empty at the top), and null,
    as ``license`` and ``cosine`` are, if there is none. Every line of a text
    is looked at, wherever it stands. An SPDX expression has cosine 1. A directory
    with several licence files has the one nearest to its template. Null paths
    inherit nothing.
    """
    name = F.regexp_extract("path", "([^/]*)$", 1)
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    files = files.select("path", directory.alias("directory"), is_license.alias("is_license"), "text")
    declared, notices = _declared(F.col("text")), _notices(F.col("text"), F.col("is_license"))
    files = files.select("path", "directory", "is_license", declared.alias("declared"), notices.alias("notices"))
    files = files.withColumn("notices", F.when(F.col("declared").isNull(), F.col("notices")))
    files = stored(files.withColumn("key", F.sha2(F.array_join("notices", "\f"), 256)), "license-notices")

    several = files.where("key is not null").groupBy("key").agg(F.first("notices").alias("notices"))
    several = stored(several.select("key", F.explode("notices").alias("notice")), "distinct-notices")
    best = F.min_by(F.struct("license", "cosine"), F.struct(~F.col("full"), -F.round("cosine", 9), F.col("license")))
    best = several.join(match_templates(several, templates, least_cosine), "notice").groupBy("key").agg(best.alias("best"))
    # Most files have no notice: only the others are dealt by theirs.
    matched = files.where("key is not null").join(best, "key", "left")
    matched = matched.unionByName(files.where("key is null"), allowMissingColumns=True).select(
        "path",
        "directory",
        "is_license",
        F.coalesce("declared", "best.license").alias("license"),
        F.when(F.col("declared").isNotNull(), F.lit(1.0)).otherwise(F.col("best.cosine")).alias("cosine"),
    )

    granted = matched.where("is_license and license is not null").groupBy("directory").agg(
        F.min_by(F.struct("license", "cosine"), F.struct(-F.col("cosine"), F.col("license"))).alias("granted")
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = files.select("directory").where("directory is not null").distinct()
    ancestors = ancestors.select("directory", F.explode(F.array_distinct(above)).alias("above"))
    inherited = (
        ancestors.join(granted.withColumnRenamed("directory", "above"), "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("nearest"))
    )
    hot = files.groupBy("directory").count().where(F.col("count") > HOT_FILES)
    hot = stored(hot.select("directory", F.ceil(F.col("count") / HOT_FILES).cast("int").alias("shares")), "hot-directories")
    if hot.count() <= BROADCAST_DIRECTORIES:
        hot = F.broadcast(hot)
    shares = F.coalesce("shares", F.lit(1))
    inherited = inherited.join(hot, "directory", "left")
    inherited = inherited.select("directory", "nearest", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    placed = matched.join(hot, "directory", "left").withColumn("share", F.pmod(F.xxhash64("path"), shares).cast("int"))
    own = F.col("license").isNotNull()
    return placed.join(inherited, ["directory", "share"], "left").select(
        "path",
        F.coalesce("license", "nearest.granted.license").alias("license"),
        F.coalesce("cosine", "nearest.granted.cosine").alias("cosine"),
        F.when(own, F.col("path")).otherwise(F.col("nearest.above")).alias("found_in"),
    )
