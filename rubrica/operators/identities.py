"""Teachers under several spellings of their name, and under none: merged and published ratings."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rubrica.operators.annotations import KEY, TEXTS
from rubrica.operators.joins import broadcast_if_small
from rubrica.schemas import ANNOTATION_COLUMNS, RATINGS

MASK = "[rater]"
_LETTERS = r"\p{L}\p{Nd}"


@F.arrow_udf(StringType())
def name_key(names: pa.Array) -> pa.Array:
    """What all spellings of a name share: NFKC form in lower case with single blanks."""
    return pa.array([None if n is None else " ".join(unicodedata.normalize("NFKC", n).lower().split()) for n in names.to_pylist()],
                    pa.string())


def spellings(annotations: DataFrame) -> DataFrame:
    """Every spelling with its rows and the ``teacher_name`` it is united under.

    That is the spelling with the most rows; of equally frequent ones the smallest.
    """
    counted = annotations.groupBy(F.col("teacher_name").alias("spelling")).agg(F.count("*").alias("rows"))
    counted = counted.withColumn("_key", name_key("spelling"))
    chosen = counted.groupBy("_key").agg(F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("teacher_name"))
    return counted.join(chosen, "_key").select("spelling", "teacher_name", "rows")


def merge_identities(annotations: DataFrame, united: DataFrame) -> DataFrame:
    """``annotations`` under the names that ``united`` (see ``spellings``) gives, one row per key.

    Where several rows meet, the latest one stays, nulls included, with the earliest
    ``created_at`` of them; of equally late rows the one with the smallest spelling.
    ``merged`` tells how many met. Rows without a name are left out, as no key lacks one.
    """
    named = annotations.withColumnRenamed("teacher_name", "spelling").join(
        broadcast_if_small(united.select("spelling", "teacher_name")), "spelling")
    kept = [c for c in ANNOTATION_COLUMNS if c not in (*KEY, "created_at")]
    latest_first = F.struct(-F.unix_micros("timestamp"), F.col("spelling"), F.col("id"))
    merged = named.groupBy(*KEY).agg(F.min_by(F.struct(*kept), latest_first).alias("_last"),
                                     F.min("created_at").alias("created_at"), F.count("*").alias("merged"))
    return merged.select(*[F.col(c if c in (*KEY, "created_at") else f"_last.{c}") for c in ANNOTATION_COLUMNS], "merged")


def pseudonym(name: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a name in hex: nobody can tell whose it is, or try names out, without the secret."""
    key = secret.ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))), 256)


def _words(text: Column) -> Column:
    """Distinct runs of letters and digits, whatever their case, and ''."""
    found = F.regexp_extract_all(text, F.lit(f"([{_LETTERS}]+)"))
    return F.array_distinct(F.concat(F.transform(found, lambda w: F.lower(F.upper(w))), F.array(F.lit(""))))


def mask_names(df: DataFrame, text: str, names: DataFrame) -> DataFrame:
    """``df`` with every one of ``names`` (a table with one column) in ``text`` replaced by MASK.

    Case is ignored. A name counts where no letter or digit touches it; of overlapping
    ones the leftmost counts, then the longest. Names and texts meet by the word of the
    name that fewest names have, so a text is searched only for names it may hold. Texts
    can be long and many: their words carry a digest, and no join broadcasts them.
    """
    names = names.toDF("name").where("name <> ''").distinct()
    words = names.select("name", F.explode(_words(F.col("name"))).alias("word"))
    common = words.groupBy("word").agg(F.count("*").alias("names"))
    # '' is in every name and text, so it is chosen only for names that are all marks.
    rank = F.struct((F.col("word") == "").alias("none"), "names", "word")
    listed = words.join(common.hint("merge"), "word").groupBy("name").agg(F.min(rank).alias("r")).select("name", "r.word")
    texts = df.select(F.col(text).alias("text")).where(F.col("text").isNotNull()).distinct().withColumn("digest", F.sha2("text", 256))
    searched = texts.select("digest", F.explode(_words(F.col("text"))).alias("word"))
    found = searched.join(broadcast_if_small(listed.hint("merge")), "word").groupBy("digest").agg(
        F.sort_array(F.collect_set(F.struct(F.length("name").alias("size"), "name")), asc=False).alias("names"))
    found = texts.join(found.hint("merge"), "digest")
    quoted = F.transform("names", lambda n: F.concat(F.lit("\\Q"), F.replace(n["name"], F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")))
    pattern = F.concat(F.lit(f"(?iu)(?<![{_LETTERS}])(?:"), F.array_join(quoted, "|"), F.lit(f")(?![{_LETTERS}])"))
    masked = found.select(F.col("text").alias("_text"), F.regexp_replace("text", pattern, F.lit(MASK)).alias("_masked"))
    return (df.join(masked.hint("merge"), F.col(text) == F.col("_text"), "left")
            .withColumn(text, F.coalesce("_masked", F.col(text))).drop("_text", "_masked"))


def release(annotations: DataFrame, catalog: DataFrame, secret: bytes) -> DataFrame:
    """Ratings for publication: texts, model facts and ratings, teachers under pseudonyms and masked in comments.

    The texts' 'nan' (a missing text) becomes null. Ids and times are left out. Neither
    the secret nor the names are part of the result; the same secret gives the same
    pseudonyms in a later release.
    """
    rows = mask_names(annotations, "teacher_comments", annotations.select("teacher_name"))
    facts = catalog.select("dataset_name", "model_family", "retrieval").dropDuplicates(["dataset_name"])
    return rows.join(facts, "dataset_name", "left").select(
        pseudonym(F.col("teacher_name"), secret).alias("rater"), "dataset_name", "row_index", "model_family", "retrieval",
        *[F.nullif(F.col(t), F.lit("nan")).alias(t) for t in TEXTS], *RATINGS, F.col("teacher_comments").alias("comment"))
