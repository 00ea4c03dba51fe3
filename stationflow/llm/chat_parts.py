"""Chat formatting: typed content parts flattened into one text with placeholders, turns and a loss mask.

Everything here is a column expression, so formatting runs inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn is written <turn>role<separator>text<end>, an attachment <slot>type-number<close>.
TURN, SEPARATOR, END, SLOT, CLOSE = "### ", ": ", " </turn>\n", "<part:", ">"
# What texts and roles hold of the letters that control strings are made of, and how it is written.
CONTROL = {"\\": "\\0", "#": "\\1", "<": "\\2", ":": "\\3"}
PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    """``text`` without any character that control strings begin with; ``unescape`` gives it back."""
    for plain, coded in CONTROL.items():
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(CONTROL.items()):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def text_parts(text: Column) -> Column:
    """A plain text as a list of one typed part."""
    absent = [F.lit(None).alias(n) for n in ("uri", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *absent)).cast(f"array<{PART}>")


def expanded_tokens(part: Column, patch: int = 14, audio_rate: float = 12.5, page_tokens: int = 576) -> Column:
    """Tokens that a model puts in the place of an attachment: image patches, audio frames or document pages."""
    across, down = (F.ceil(F.coalesce(part[side], F.lit(0)) / patch) for side in ("width", "height"))
    frames = F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * audio_rate)
    return (F.when(part["type"] == "image", across * down).when(part["type"] == "audio", frames)
            .otherwise(F.coalesce(part["pages"], F.lit(0)) * page_tokens).cast("long"))


def plain(part: Column, number: Column) -> Column:
    return escape(F.coalesce(part["text"], F.lit("")))


def placeholder(part: Column, number: Column) -> Column:
    return F.concat(F.lit(SLOT), part["type"], F.lit("-"), number.cast("string"), F.lit(CLOSE))


HANDLERS = {"text": plain, "image": placeholder, "audio": placeholder, "document": placeholder}


def visit(part: Column, number: Column, handlers: dict[str, Callable[[Column, Column], Column]]) -> Column:
    """What the handler of the part's type makes of it; parts of other types give nothing."""
    found = F.lit("")
    for kind, handler in handlers.items():
        found = F.when(part["type"] == kind, handler(part, number)).otherwise(found)
    return found


def format_chats(turns: DataFrame, by: str = "conv_id", order: str = "turn", role: str = "role", parts: str = "parts",
                 learn: str = "assistant") -> DataFrame:
    """One row for each conversation: ``formatted`` text, ``attachments`` and ``loss_spans``.

    ``turns`` has a row for each turn with its ``parts``, an array of ``PART``.
    A visitor writes text escaped and puts a numbered placeholder for each
    image, audio clip and document; numbers count the parts of the turn from 0.
    An attachment has the turn's place, its number, type, uri, and ``tokens``,
    the length of what takes the placeholder's place. Loss spans are start and
    length, in characters, of what the turns of ``learn`` say in ``formatted``.

    Turns stand in ``order``, those without a place first; turns that tie stand
    in order of role and text. A missing role, text or part list is an empty
    one. Other columns are left out. No rows give no rows.
    """
    listed = F.coalesce(F.col(f"`{parts}`"), F.array().cast(f"array<{PART}>"))
    attached = F.transform(listed, lambda p, i: F.struct(
        i.cast("long").alias("number"), p["type"].alias("type"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens")))
    said = turns.select(
        F.col(f"`{by}`").alias("by"), F.col(f"`{order}`").alias("at"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.array_join(F.transform(listed, lambda p, i: visit(p, i, HANDLERS)), "").alias("said"),
        F.filter(attached, lambda a: a["type"].isin("image", "audio", "document")).alias("attached"))
    said = said.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SEPARATOR)))
    size = F.length("head") + F.length("said") + len(END)
    line = Window.partitionBy("by").orderBy("at", "role", "said")
    before = F.coalesce(F.sum(size).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = said.select("by", F.struct(
        F.row_number().over(line).cast("long").alias("nth"), (before + F.length("head")).alias("start"), F.length("said").cast("long").alias("length"),
        (F.col("role") == learn).alias("learnt"), F.concat("head", "said", F.lit(END)).alias("written"), "attached").alias("turn"))
    chats = placed.groupBy("by").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return chats.select(
        F.col("by").alias(by), F.array_join("turns.written", "").alias("formatted"),
        F.flatten(F.transform("turns", lambda t: F.transform(t["attached"], lambda a: F.struct(
            (t["nth"] - 1).alias("turn"), *[a[n].alias(n) for n in ("number", "type", "uri", "tokens")])))).alias("attachments"),
        F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: F.struct(
            t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, ``role`` and ``text``; attachments stay as placeholders."""
    marked = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SEPARATOR, 1)).alias("role"),
        unescape(F.substr(t, F.locate(SEPARATOR, t) + len(SEPARATOR))).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digest_chats(turns: DataFrame) -> DataFrame:
    """Plain turns (``conv_id``, ``turn``, ``role``, ``text``) formatted, with counts and digests of what reads back.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn, and
    ``loss_sha256`` the text that the loss mask selects.
    """
    chats = format_chats(turns.withColumn("parts", text_parts(F.col("text"))))
    read = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
