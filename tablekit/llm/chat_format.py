"""Chat conversations as training text with a loss mask.

A message holds content parts: text, images, audio and documents. A visitor flattens
them in order: text is kept, any other part becomes a placeholder, and its reference
and the number of tokens it will take are recorded.

A turn is written ``<|start|>role<|message|>content<|end|>``. Inside roles and texts a
backslash is put into every string that could be taken for a control string, of this
template or of others in use, and backslashes are doubled; ``unescaped`` undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

#: The first character of a control string: ``<|...``, ``<s>``, ``</s>``, ``<<SYS>>``,
#: ``<</SYS>>``, ``[INST]`` and ``[/INST]``.
_CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"

PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"


def escaped(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, "$1\\\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_cost(part: Column, patch: int = 28, audio_rate: float = 12.5, page_tokens: int = 1024) -> Column:
    """Tokens that replace a part's placeholder: one for each image patch, for each tick
    of audio, and a fixed number for each document page. At least one."""
    cost = (F.when(part["kind"] == "image", F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch))
            .when(part["kind"] == "audio", F.ceil(part["seconds"] * audio_rate))
            .when(part["kind"] == "document", part["pages"] * page_tokens))
    return F.greatest(F.coalesce(cost, F.lit(1)), F.lit(1)).cast("long")


def _content(parts: Column) -> Column:
    """What a turn says: its texts, and a placeholder for every other part (one of unknown
    kind counts as a document). Texts side by side are escaped as one, so that their ends
    cannot form a control string together."""
    def visit(state: Column, part: Column) -> Column:
        holder = F.lit(PLACEHOLDERS["document"])
        for kind, text in PLACEHOLDERS.items():
            holder = F.when(part["kind"] == kind, F.lit(text)).otherwise(holder)
        is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
        return F.when(is_text, F.struct(state["done"].alias("done"), F.concat(state["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))) \
            .otherwise(F.struct(F.concat(state["done"], escaped(state["open"]), holder).alias("done"), F.lit("").alias("open")))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, nothing, visit, lambda state: F.concat(state["done"], escaped(state["open"])))


def text_parts(text: Column) -> Column:
    """The parts of a message that is only text."""
    nothing = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *nothing)).cast(f"array<{PART}>")


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, parts`` (see ``PART``).

    Returns ``conv_id`` and

    * ``turns``: for each turn its formatted ``text``, and the ``loss_start`` and
      ``loss_length`` of what the model is trained on, in code points of that text
      (length 0 unless the role is ``trained_role``);
    * ``attachments``: for each placeholder, in order, its ``kind``, ``ref`` and ``tokens``;
    * ``formatted``: the whole text; ``n_tokens_attached``: the tokens of all attachments.

    Turns are in order of ``turn``, those without a number last; turns with one number
    follow their role and content, and repeated rows stay. A null role is an empty one,
    and rows without ``conv_id`` form one conversation. All turns of a conversation meet
    in one row, as the result needs them.
    """
    role = F.coalesce("role", F.lit(""))
    content = _content(F.col("parts"))
    head = F.concat(F.lit(START), escaped(role), F.lit(MESSAGE))
    loss = F.when(role == trained_role, F.char_length("content")).otherwise(0)
    others = F.filter("parts", lambda part: F.coalesce(part["kind"], F.lit("text")) != "text")
    attached = F.transform(others, lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                                                         token_cost(part).alias("tokens")))
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn"), role.alias("role"),
                    F.concat("head", "content", F.lit(END)).alias("text"),
                    F.char_length("head").alias("loss_start"), loss.alias("loss_length"), "attached")
    written = (messages.withColumn("content", F.coalesce(content, F.lit(""))).withColumn("head", head)
               .withColumn("attached", F.coalesce(attached, F.array())))
    return (written.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
            .select("conv_id",
                    F.transform("all", lambda t: F.struct(t["text"].alias("text"), t["loss_start"].alias("loss_start"),
                                                          t["loss_length"].alias("loss_length"))).alias("turns"),
                    F.flatten("all.attached").alias("attachments"))
            .withColumn("formatted", F.array_join("turns.text", ""))
            .withColumn("n_tokens_attached", F.aggregate("attachments", F.lit(0).cast("long"),
                                                         lambda total, a: total + a["tokens"])))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``text`` as they were given
    (placeholders stay in the text)."""
    pieces = F.filter(F.split(formatted, r"<\|start\|>"), lambda _, at: at > 0)
    return F.transform(pieces, lambda piece: F.struct(
        unescaped(F.substring_index(piece, MESSAGE, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(piece, MESSAGE, -1), END, 1)).alias("text")))


def masked_text(turns: Column) -> Column:
    """All text under the loss mask, as it was given."""
    return unescaped(F.array_join(F.transform(turns, lambda t: F.substring(t["text"], t["loss_start"] + 1,
                                                                           t["loss_length"])), ""))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format text messages (``conv_id, turn, role, text``) and tell from the output what
    it holds: digests of all turns and of the text under the loss mask, and lengths."""
    done = format_conversations(messages.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    told = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (done.select("conv_id", parse(F.col("formatted")).alias("read"), masked_text(F.col("turns")).alias("loss"),
                        "formatted")
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
