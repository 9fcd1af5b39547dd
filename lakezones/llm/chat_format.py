"""One chat format for records of many layouts.

Chat data comes as lists of messages, as prompts with completions, or as
instructions with inputs and outputs, under different names.  A record's
layout shows in the paths of the fields that it fills.  The hash of those
paths, its fingerprint, picks a mapping that is declared, not programmed:
which list holds the turns and what its fields are called, or which field is
whose turn.  New layouts are new lines in ``LAYOUTS``.

The turns are then written in one template.  Control strings of this and
other templates that occur inside a text are escaped, so no text can end its
own turn, and reading back gives the very texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: For each layout, the list that holds its turns with the fields for role and
#: text, or the fields that hold one turn each with their roles, in order.
LAYOUTS: tuple[tuple, ...] = (
    ("messages", "role", "content"),
    ("messages", "from", "value"),
    ("conversations", "from", "value"),
    ("conversations", "role", "content"),
    ("dialog", "speaker", "text"),
    (("prompt", "user"), ("completion", "assistant")),
    (("system", "system"), ("prompt", "user"), ("completion", "assistant")),
    (("prompt", "user"), ("response", "assistant")),
    (("system", "system"), ("prompt", "user"), ("response", "assistant")),
    (("question", "user"), ("answer", "assistant")),
    (("instruction", "user"), ("output", "assistant")),
    (("instruction", "user"), ("input", "user"), ("output", "assistant")),
    (("system", "system"), ("instruction", "user"), ("output", "assistant")),
    (("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
)
#: Other names of the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "chatbot": "assistant"}

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat templates and tokenizers give a meaning.
CONTROL = (START, MIDDLE, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|system|>",
           "<|user|>", "<|assistant|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>", "<start_of_turn>", "<end_of_turn>")

_LISTS = {layout[0]: () for layout in LAYOUTS if isinstance(layout[0], str)}
for _layout in LAYOUTS:
    if isinstance(_layout[0], str):
        _LISTS[_layout[0]] = tuple(dict.fromkeys((*_LISTS[_layout[0]], *_layout[1:])))
_FIELDS = tuple(dict.fromkeys(field for layout in LAYOUTS if not isinstance(layout[0], str) for field, _ in layout))
_RECORD = ", ".join([f"`{f}` string" for f in _FIELDS] + [
    f"`{name}` array<struct<{', '.join(f'`{f}`: string' for f in fields)}>>" for name, fields in _LISTS.items()])


def _paths(layout: tuple) -> list[str]:
    if isinstance(layout[0], str):
        return [layout[0], *(f"{layout[0]}[].{field}" for field in layout[1:])]
    return [field for field, _ in layout]


def _hash_paths(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprint(record: Column) -> Column:
    """Hash of the paths of all fields of a parsed record that any layout knows and the record fills."""
    flat = [F.when(record[f].isNotNull(), F.lit(f)) for f in _FIELDS]
    nested = [F.when(record[name].isNotNull(), F.lit(name)) for name in _LISTS]
    for name, fields in _LISTS.items():
        nested += [F.when(F.size(F.array_compact(record[name][f])) > 0, F.lit(f"{name}[].{f}")) for f in fields]
    return _hash_paths(F.array_compact(F.array(*flat, *nested)))


def _turn(role: Column, text: Column) -> Column:
    name = F.lower(F.coalesce(role, F.lit("")))
    known = reduce(lambda found, names: found.when(name == names[0], F.lit(names[1])), ROLES.items(), F.when(F.lit(False), ""))
    return F.struct(F.coalesce(known, role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(record: Column, layout: tuple) -> Column:
    if isinstance(layout[0], str):
        name, role, text = layout
        return F.transform(record[name], lambda turn: _turn(turn[role], turn[text]))
    return F.array(*[_turn(F.lit(role), record[field]) for field, role in layout])


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """Turn JSON records of any known layout into lists of turns.

    Adds ``turns``, an array of ``role`` and ``text``, and ``layout``, the
    number of the mapping in ``LAYOUTS``.  Fields that no layout knows do not
    matter.  A null text or role is empty.  A record of no known layout, or
    that is not a JSON object, has null ``turns`` and ``layout``, so that it
    can be told and kept.
    """
    parsed = records.withColumn("_record", F.from_json(column, _RECORD)).withColumn("_print", fingerprint(F.col("_record")))
    record, layout, turns = F.col("_record"), F.lit(None).cast("int"), F.lit(None)
    for number, mapping in reversed(list(enumerate(LAYOUTS))):
        same = F.col("_print") == _hash_paths(F.array(*[F.lit(p) for p in _paths(mapping)]))
        layout = F.when(same, F.lit(number)).otherwise(layout)
        turns = F.when(same, _turns(record, mapping)).otherwise(turns)
    return parsed.withColumns({"turns": turns, "layout": layout}).drop("_record", "_print")


def escape(text: Column) -> Column:
    """Break every control string in ``text`` with a backslash after its first
    character; backslashes of the text itself are doubled."""
    quoted = [c[1:].replace("|", r"\|").replace("[", r"\[").replace("]", r"\]") for c in CONTROL]
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={'|'.join(quoted)})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(chats: DataFrame) -> DataFrame:
    """Write ``turns`` in the template, and mark what a model should learn to say.

    Adds ``formatted`` and ``loss``, an array with the start and length, in
    characters, of each assistant text.  Null turns have null ``formatted``.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("learn")))
    empty = F.expr("named_struct('at', 0L, 'loss', cast(array() as array<struct<start: bigint, length: bigint>>))")

    def step(state: Column, part: Column) -> Column:
        start, length = state["at"] + F.length(part["head"]), F.length(part["text"]).cast("bigint")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(part["learn"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    joined = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return (chats.withColumn("_parts", parts).withColumn("formatted", joined)
            .withColumn("loss", F.aggregate("_parts", empty, step, lambda state: state["loss"])).drop("_parts"))


def read_back(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` by those read from ``formatted``, and add ``learned``,
    the texts that lie under the ``loss`` mask."""
    mark = [m.replace("|", r"\|") for m in (START, MIDDLE, END)]
    pattern = F.lit(f"(?s){mark[0]}(.*?){mark[1]}(.*?){mark[2]}")
    roles, texts = (F.regexp_extract_all("formatted", pattern, F.lit(n)) for n in (1, 2))
    return chats.withColumn("turns", F.zip_with(roles, texts, lambda role, text: F.struct(
        unescape(role).alias("role"), unescape(text).alias("text")))).withColumn(
        "learned", F.transform("loss", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format all records and digest what can be read back from the output.

    ``records`` has ``conv_id`` and ``record``; returns ``conv_id``,
    ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    chats = read_back(format_chats(canonical_turns(records.select("conv_id", "record"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return chats.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
