"""Chat records of many layouts as one kind of training text, with DataFrame functions only.

Instruction data comes as prompts with completions, instructions with outputs
or lists of messages. The nested field names of a record are hashed; the hash selects a
declared layout, which says where the turns are. All turns are then written
with the same marks, next to a loss mask that covers what the assistant says.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.textstats import let

OPEN, CLOSE = "<turn>", "</turn>"
MARK = "(</?turn>)"
LEARNT_ROLE = "assistant"


@dataclass(frozen=True)
class Fields:
    """A layout with one field for each turn: pairs of a role and the field or fields that hold its text."""
    turns: tuple[tuple[str, str | tuple[str, ...]], ...]

    def shape(self) -> str:
        names = [n for _, held in self.turns for n in ((held,) if isinstance(held, str) else held)]
        return f"OBJECT<{', '.join(sorted(names))}>"

    def read(self, record: Column) -> Column:
        def text(held: str | tuple[str, ...]) -> Column:
            parts = [F.nullif(F.try_variant_get(record, f"$.{n}", "string"), F.lit("")) for n in ((held,) if isinstance(held, str) else held)]
            return F.concat_ws("\n\n", *parts)
        return F.array(*[_turn(F.lit(role), text(held)) for role, held in self.turns])


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages, each with a role and a text; ``roles`` translates other names of roles."""
    items: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def shape(self) -> str:
        return f"OBJECT<{self.items}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def read(self, record: Column) -> Column:
        held = F.try_variant_get(record, f"$.{self.items}", f"array<struct<`{self.role}`: string, `{self.text}`: string>>")

        def turn(m: Column) -> Column:
            role = m[self.role]
            for theirs, ours in self.roles:
                role = F.when(m[self.role] == theirs, ours).otherwise(role)
            return _turn(role, m[self.text])
        return F.transform(held, turn)


LAYOUTS = (
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("user", ("instruction", "input")), ("assistant", "output"))),
    Fields((("system", "system"), ("user", "instruction"), ("assistant", "output"))),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def fingerprint(record: Column) -> Column:
    """A hash of the names and nesting of a record's fields, whatever their values and scalar types."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\(\d+,\s*\d+\))?(?=[,>])", ""))


def escape(text: Column) -> Column:
    """The text with a backslash before every turn mark that it quotes."""
    return F.regexp_replace(text, MARK, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + MARK, "$1")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    # A pair of backslashes stands for one, so split there before reading line ends.
    return F.array_join(F.transform(F.split(role, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record", layouts: Sequence[Fields | Messages] = LAYOUTS) -> DataFrame:
    """Each record's turns as one text: the id, ``formatted`` and ``loss``.

    ``record_col`` holds JSON text. A turn is written as ``<turn>role``, a line
    end, its text, a line end, ``</turn>`` and a line end. ``loss`` lists the
    parts that a model is trained to write, the assistant's texts, by their first byte and
    length in bytes of UTF-8. Records that are NULL, no JSON or of no declared layout keep
    their row, with NULL in both columns. Missing roles and texts count as empty,
    repeated records are formatted each, and other columns are left aside.
    """
    parsed = records.select(F.col(id_col), F.try_parse_json(record_col).alias("record"))
    parsed = parsed.select(id_col, "record", fingerprint(F.col("record")).alias("shape"))
    turns = F.lit(None)
    for layout in layouts:
        declared = F.xxhash64(F.lit(layout.shape()))
        turns = F.when(F.col("shape") == declared, layout.read(F.col("record"))).otherwise(turns)
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), _escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == LEARNT_ROLE).alias("learnt")))
    tail = f"\n{CLOSE}\n"
    size = lambda text: F.octet_length(text).cast("bigint")
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start: bigint, length: bigint>>").alias("spans"))
    spans = F.aggregate("written", nothing, lambda done, t: F.struct(
        (done["at"] + size(t["head"]) + size(t["text"]) + len(tail)).alias("at"),
        F.when(t["learnt"], F.array_append(done["spans"], F.struct((done["at"] + size(t["head"])).alias("start"), size(t["text"]).alias("length"))))
        .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])
    whole = F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["text"], F.lit(tail))), "")
    return parsed.select(id_col, turns.alias("turns")).select(id_col, written.alias("written")).select(id_col, whole.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as they were: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, f"\n{CLOSE}\n"), lambda part: part != "")
    return F.transform(parts, lambda part: let(F.instr(part, "\n"), lambda line_end: F.struct(
        _unescape_role(F.substring(part, F.lit(len(OPEN) + 1), line_end - len(OPEN) - 1)).alias("role"),
        unescape(F.substring(part, line_end + 1, F.length(part))).alias("text"))))


def learnt_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask as they were, in order."""
    return let(F.encode(formatted, "UTF-8"), lambda raw: F.transform(loss, lambda span: unescape(
        F.decode(F.substring(raw, (span["start"] + 1).cast("int"), span["length"].cast("int")), "UTF-8"))))


def chat_checksums(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the output of :func:`format_chats` holds, read back from it, to compare with its source.

    ``turns_sha256`` is over each turn's role and text, both with a line end.
    ``loss_chars`` and ``loss_sha256`` are over the texts under the loss mask end to end.
    """
    turns, learnt = read_turns(F.col("formatted")), learnt_texts(F.col("formatted"), F.col("loss"))
    read = chats.select(id_col, turns.alias("turns"), F.array_join(learnt, "").alias("learnt"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(id_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
