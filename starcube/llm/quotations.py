"""Reply-ordered conversations from messages that quote each other.

A line's quote level is the number of ``>`` before it. The text of a quoted line, in lower case and with
single spaces, is hashed and joined to the lines that earlier messages of the conversation wrote
themselves. A message answers the latest message that its least nested linked quote comes from. Quotes, and
the line that introduces one, are removed from the text.

Links are followed to the first message of each thread by doubling the distance, so that a chain of any
length takes few joins. In the order of ``thread``, ``depth`` and place, every message comes after the one
it answers. Everything is a DataFrame expression.

* null or empty text: an empty text without quotes, linked to nothing
* a quote whose original isn't there: removed, but not linked; a message without links begins a thread
* null conversation or place: such messages link to nothing and begin threads
* repeated rows, or places that come twice: each row comes back, with the links of all rows of its place
* a line that several messages wrote: the first of them is its original
* empty table: no rows; other columns are kept, and replaced where they have the name of an added one
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.storage import staged

_MARKS = r"^((?:[ \t]*>)+)"
# Lines such as "On Monday, Ann wrote:", in English, German, French and Spanish.
_INTRODUCTION = r"(?i)^\s*(on|am|le|el)\b.*\b(wrote|schrieb|écrit|escribió)\b.*:\s*$"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\r?\n")


def without_quotes(text: Column) -> Column:
    """The text's own lines, without the introduction of a quote that follows."""
    lines = _lines(text)
    after = lambda i: F.coalesce(quote_level(F.get(lines, i + 1)), F.lit(0))
    own = F.filter(lines, lambda line, i: (quote_level(line) == 0) & ~(line.rlike(_INTRODUCTION) & (after(i) > 0)))
    return F.trim(F.array_join(own, "\n"))


def parents(messages: DataFrame) -> DataFrame:
    """``conversation``, ``place`` and ``parent``, the place of the answered message, of messages that quote one."""
    known = messages.where("conversation is not null and place is not null")
    lines = known.select("conversation", "place", F.explode(_lines(F.col("text"))).alias("line"))
    passage = F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", _MARKS, ""), r"\s+", " ")))
    passages = lines.select("conversation", "place", quote_level(F.col("line")).alias("level"), passage.alias("passage")).where("passage != ''")
    passages = passages.withColumn("passage", F.xxhash64("passage"))
    originals = staged(passages.where("level = 0").groupBy("conversation", "passage").agg(F.min("place").alias("source")), "originals")
    quotes = staged(passages.where("level > 0").distinct(), "quotes")
    found = quotes.join(originals, ["conversation", "passage"]).where("source < place")
    # the least nested quote first, then the latest source
    return found.groupBy("conversation", "place").agg(F.max(F.struct(-F.col("level"), F.col("source").alias("source")))["source"].alias("parent"))


def threads(links: DataFrame) -> DataFrame:
    """Adds ``thread``, the first message that the links lead to, and ``depth``, the number of links to it."""
    reached = staged(links.withColumns({"thread": F.col("parent"), "depth": F.lit(1).cast("long")}), "threads")
    while True:
        ahead = reached.select("conversation", F.col("place").alias("thread"), F.col("thread").alias("_next"), F.col("depth").alias("_more"))
        joined = reached.join(ahead, ["conversation", "thread"], "left")
        further = staged(
            joined.select(
                "conversation", "place", "parent", F.coalesce("_next", "thread").alias("thread"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("_next").isNotNull().alias("moved")
            ),
            "threads",
        )
        if not further.where("moved").limit(1).count():
            return reached
        reached = further.drop("moved")


def reply_order(frame: DataFrame, conversation: str = "conv_id", place: str = "turn", text: str = "text") -> DataFrame:
    """The messages without quotes, with the ``parent`` that each answers, its ``thread`` and ``depth``."""
    messages = frame.select(frame[conversation].alias("conversation"), frame[place].alias("place"), frame[text].alias("text"))
    found = staged(threads(parents(messages)), "replies").select(
        F.col("conversation").alias("_conversation"), F.col("place").alias("_place"), F.col("parent").alias("_parent"), F.col("thread").alias("_thread"), F.col("depth").alias("_depth")
    )
    joined = frame.join(found, (frame[conversation] == found["_conversation"]) & (frame[place] == found["_place"]), "left")
    kept = [c for c in frame.columns if c not in ("parent", "thread", "depth")]
    return joined.withColumn(text, without_quotes(F.col(text))).select(
        *kept, F.col("_parent").alias("parent"), F.coalesce("_thread", place).alias("thread"), F.coalesce("_depth", F.lit(0)).alias("depth")
    )
