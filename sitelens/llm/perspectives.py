"""Dialogues rendered from the side of each of their speakers.

For training on dialogues of several people, every speaker takes the part of the
assistant once. Its turns are rendered as the assistant's and are the ones to
learn from; the others become users with their names, and system turns stay
system turns. ``learned`` gives the stretches of the text that count for the
loss, in code points with exclusive ends: the assistant's words and the mark
that ends its turn.

A dialogue is one text for each speaker, with all its turns. It is put together once
and rendered for all of them where it stands.

Repeated rows of a numbered turn count once; different texts of one turn stand in
the order of speaker and text. Turns without a number come last, in the same order,
each row as a turn of its own since a speaker may say the same again. A turn without
a speaker is rendered as a user without a name, and nobody takes its part. A null text
is empty. Rows without a dialogue id belong to no dialogue and are left out, and so
are dialogues without a speaker. Columns that are not named here are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that are handed on at once.
_HANDED_ON = 8 << 20
START, END = "<|im_start|>", "<|im_end|>"


def render(turns: list[tuple[str | None, str]], assistant: str, system: str = "system") -> tuple[str, list[tuple[int, int]]]:
    """(text, learned) of turns, pairs of speaker and text, with ``assistant`` as the assistant."""
    out, learned, at = [], [], 0
    for speaker, text in turns:
        if speaker == assistant:
            head = f"{START}assistant\n"
            learned.append((at + len(head), at + len(head) + len(text) + len(END)))
        elif speaker == system:
            head = f"{START}system\n"
        else:
            head = f"{START}user name={speaker}\n" if speaker else f"{START}user\n"
        out.append(f"{head}{text}{END}\n")
        at += len(out[-1])
    return "".join(out), learned


_RESULT = "conv_id long, assistant string, n_turns long, text string, learned array<struct<start:long,end:long>>"


def rotate(conversations: DataFrame, system: str = "system") -> DataFrame:
    """(conv_id, assistant, n_turns, text, learned): each dialogue for each of its speakers."""
    said = conversations.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").isNull().alias("loose"),
        "turn",
        F.when(F.col("role") != "", F.col("role")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = said.groupBy(*said.columns).agg(F.count(F.lit(1)).alias("rows"))
    ordered = F.sort_array(F.collect_list(F.struct("loose", "turn", "speaker", "text", "rows")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.string()]
        types.append(pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        names = ["conv_id", "assistant", "n_turns", "text", "learned"]
        rows: list[tuple] = []
        size = 0

        def handed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)
            rows.clear()
            return batch

        for batch in batches:
            for at in range(batch.num_rows):
                conv, found = batch.column("conv_id")[at].as_py(), batch.column("turns")[at].as_py()
                told = [(t["speaker"], t["text"]) for t in found for _ in range(t["rows"] if t["loose"] else 1)]
                for assistant in sorted({speaker for speaker, _ in told} - {None, system}):
                    text, learned = render(told, assistant, system)
                    rows.append((conv, assistant, len(told), text, learned))
                    size += len(text)
                    if size > _HANDED_ON:
                        yield handed_on()
                        size = 0
        if rows:
            yield handed_on()

    return turns.groupBy("conv_id").agg(ordered.alias("turns")).mapInArrow(run, _RESULT)
