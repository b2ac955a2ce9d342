"""Chat formatting: conversations of typed content parts as one training string each.

Every turn becomes ``<|turn|>role<|text|>content<|end|>``. Control strings inside a text get a
backslash after their first character, so that no tokenizer takes them for markup, and
``plain`` takes it out again. Images, audio and documents become ``<|image|>``, ``<|audio|>``
and ``<|document|>`` placeholders in their place among the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that a model spends on one unit of an attachment: an image tile, a second, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
PARTS = "array<struct<kind:string,text:string,uri:string,units:int>>"
ATTACHMENTS = "array<struct<kind:string,uri:string,tokens:bigint>>"


CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\]))"
#: Also what the text of the next part may complete.
UNFINISHED = r"(<(?=\||/?s>|/?s?\z)|\[(?=/?INST\]|/?(?:I|IN|INS|INST)?\z))"


def escaped(text: Column, control: str = CONTROL) -> Column:
    """``text`` without control strings: ``</s>`` becomes ``<\\/s>``, a backslash is doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, control, r"$1\\")


def plain(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            F.lit(None).cast("string").alias("uri"),
            F.lit(None).cast("int").alias("units"),
        )
    )


def flattened(parts: Column) -> Column:
    """Parts in order as one string: escaped texts, and a placeholder for each attachment."""

    def visit(part: Column, at: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        text = F.coalesce(part["text"], F.lit(""))
        return (
            F.when(part["kind"].isin(*TOKENS_PER_UNIT), placeholder)
            .when(at < F.size(parts) - 1, escaped(text, UNFINISHED))
            .otherwise(escaped(text))
        )

    return F.array_join(F.transform(parts, visit), "")


def attachments(parts: Column) -> Column:
    """References of the parts that aren't text, with the tokens that each expands to."""
    tokens = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    return F.transform(
        F.filter(parts, lambda part: part["kind"].isin(*TOKENS_PER_UNIT)),
        lambda part: F.struct(
            part["kind"],
            part["uri"],
            (F.element_at(tokens, part["kind"]) * F.coalesce(part["units"], F.lit(1))).cast("long").alias("tokens"),
        ),
    )


def has_parts(turns: DataFrame) -> bool:
    """Whether a column ``parts`` holds content parts; any other column of that name is ignored."""
    kind = turns.schema["parts"].dataType if "parts" in turns.columns else None
    wanted = {"kind", "text", "uri", "units"}
    return isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and set(kind.elementType.names) == wanted


def format_conversations(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss`` and ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, or ``parts`` (see ``PARTS``) in
    place of the text. Turns stand in the order of ``turn``, null first; turns that tie stand by
    role and content, and repeated rows are repeated turns. A null role or text is empty. ``loss``
    lists the contents to train on, those of the role ``trained``: the turn's position, and the
    start and length of its content within the turn's string.
    """
    typed = has_parts(turns)
    parts = F.transform("parts", lambda part: F.struct(*[part[name] for name in ("kind", "text", "uri", "units")])) if typed else text_parts(F.col("text"))
    parts = F.coalesce(parts.cast(PARTS), F.array().cast(PARTS))
    each = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            flattened(parts).alias("content"),
            (attachments(parts) if typed else F.array()).cast(ATTACHMENTS).alias("attached"),
        ).alias("each"),
    )
    grouped = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("each")).alias("each"))
    opening = lambda turn: F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))
    spans = F.transform(
        "each",
        lambda turn, at: F.struct(
            at.alias("turn"),
            F.length(opening(turn)).alias("start"),
            F.length(turn["content"]).alias("length"),
            (turn["role"] == trained).alias("trained"),
        ),
    )
    return grouped.select(
        "conv_id",
        F.array_join(
            F.transform("each", lambda turn: F.concat(opening(turn), turn["content"], F.lit(END))), ""
        ).alias("formatted"),
        F.transform(
            F.filter(spans, lambda span: span["trained"]),
            lambda span: F.struct(span["turn"], span["start"], span["length"]),
        ).alias("loss"),
        F.flatten(F.transform("each", lambda turn: turn["attached"])).alias("attachments"),
    )


def turn_strings(formatted: Column) -> Column:
    """The string of each turn, markup included."""
    pieces = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece: F.concat(F.lit(TURN), piece))


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of roles, texts and trained texts, read back from formatted strings."""
    read = conversations.select("conv_id", "formatted", "loss", turn_strings(F.col("formatted")).alias("turns"))

    def role_and_text(turn: Column) -> Column:
        body = F.substring_index(F.substring_index(turn, TEXT, -1), END, 1)
        role = F.substring_index(F.substring_index(turn, TEXT, 1), TURN, -1)
        return F.concat(plain(role), F.lit("\n"), plain(body), F.lit("\n"))

    under_loss = F.array_join(
        F.transform(
            "loss", lambda span: plain(F.substr(F.get("turns", span["turn"]), span["start"] + 1, span["length"]))
        ),
        "",
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", role_and_text), ""), 256).alias("turns_sha256"),
        F.length(under_loss).cast("long").alias("loss_chars"),
        F.sha2(under_loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
