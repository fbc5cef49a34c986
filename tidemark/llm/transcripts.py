"""Raw chat transcripts to canonical turns.

A hidden Markov model walks over a transcript's lines.  Its states say who speaks and whether the line
opens a turn; it sees each line's speaker marker, if any, and a few marks of its form.  Viterbi finds the
likeliest speakers for the whole transcript, so unmarked turns and unknown markers are placed by what
surrounds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled transcripts that the model is fitted on, drawn by a hash of their ids.
TRAINING_TRANSCRIPTS = 5_000
ROLES = ("system", "user", "assistant")
#: A short word in a speaker position: "Name:", "[Name]", "<name>", "**Name:**", "### Name:",
#: "<|name|>" or "<|im_start|>name".
_NAME = r"([^\W\d_][\w .-]{0,30}?)"
_MARKER = re.compile(
    r"\s*(?:#+\s*|\*\*|>+\s*)?"
    rf"(?:<\|im_start\|>([^\W\d_]\w*)|<\|?{_NAME}\|?>|\[{_NAME}\]|([^\W\d_][\w.-]{{0,30}}?(?: [\w.-]{{1,12}})?)\s*:(?=\s|\*|$))"
    r"(?:\*\*)?:?[ \t]*")
FORMS = 16


class SpeakerModel(NamedTuple):
    """Log-probabilities; state ``2 * role`` opens a turn of the role and ``2 * role + 1`` continues it."""

    start: np.ndarray
    step: np.ndarray
    form: np.ndarray
    markers: dict[str, np.ndarray]
    unknown: np.ndarray


def marker(line: str) -> tuple[str, int]:
    """(lower-case speaker marker or "", where the text after it begins)."""
    found = _MARKER.match(line)
    return (next(g for g in found.groups() if g).lower().strip(), found.end()) if found else ("", 0)


def form(line: str, previous: str | None) -> int:
    """A line's form: whether it asks, is long, starts in lower case, and follows an empty line or nothing."""
    text = line.strip()
    return (text.endswith("?") + 2 * (len(text) > 120) + 4 * text[:1].islower() + 8 * (previous is None or not previous.strip()))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, name, state, n) counts of starts, steps, forms and markers."""
    for batch in batches:
        seen: dict[tuple[str, str, int], int] = {}

        def count(kind: str, name: object, state: int) -> None:
            key = (kind, str(name), state)
            seen[key] = seen.get(key, 0) + 1

        for turns in batch["turns"].to_pylist():
            before, previous = None, None
            for turn in turns or []:
                if not turn or turn["role"] not in ROLES:
                    continue
                for k, line in enumerate((turn["text"] or "").split("\n")):
                    state = 2 * ROLES.index(turn["role"]) + (k > 0)
                    count("start" if before is None else "step", 0 if before is None else before, state)
                    count("form", form(line, previous), state)
                    count("marker", marker(line)[0], state)
                    before, previous = state, line
        rows = [(*k, n) for k, n in seen.items()]
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)],
                                         ["kind", "name", "state", "n"])


def fit_speakers(labelled: DataFrame, training: int = TRAINING_TRANSCRIPTS, markers: int = 1_000) -> SpeakerModel:
    """Learn from transcripts with known turns (id, turns: array of role and text as written, marker included)."""
    sample = labelled.orderBy(F.xxhash64("id"), "id").limit(training).select("turns")
    counts = sample.mapInArrow(_counted, "kind string, name string, state int, n long").groupBy("kind", "name", "state").agg(F.sum("n").alias("n"))
    common = counts.where("kind = 'marker'").groupBy("kind", "name").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "name").limit(markers)
    rows = counts.where("kind <> 'marker'").collect() + counts.join(F.broadcast(common), ["kind", "name"]).select("kind", "name", "state", "n").collect()
    n_states = 2 * len(ROLES)
    start, step, forms = np.full(n_states, 0.5), np.full((n_states, n_states), 0.1), np.full((FORMS, n_states), 0.5)
    named: dict[str, np.ndarray] = {}
    for r in rows:
        if r.kind == "marker":
            named.setdefault(r.name, np.full(n_states, 0.05))[r.state] += r.n
        elif r.kind == "start":
            start[r.state] += r.n
        else:
            (step if r.kind == "step" else forms)[int(r.name), r.state] += r.n
    start[1::2] = 1e-9  # a transcript opens with a turn
    for state in range(n_states):  # and a turn is continued only by its own role
        for after in range(1, n_states, 2):
            if after // 2 != state // 2:
                step[state, after] = 1e-9
    total = sum(named.values(), np.full(n_states, 1.0))
    # A marker never seen in training more likely opens a turn than not.
    return SpeakerModel(np.log(start / start.sum()), np.log(step / step.sum(1, keepdims=True)), np.log(forms / forms.sum(0)),
                        {k: np.log(v / total) for k, v in named.items()}, np.log(np.where(np.arange(n_states) % 2, 1e-4, 1e-3)))


def speakers(lines: list[str], model: SpeakerModel) -> list[int]:
    """The likeliest state of every line."""
    came, now = np.zeros((len(lines), len(model.start)), np.int8), model.start
    for t, line in enumerate(lines):
        if t:
            ways = now[:, None] + model.step
            came[t] = ways.argmax(0)
            now = ways.max(0)
        name = marker(line)[0]
        now = now + model.form[form(line, lines[t - 1] if t else None)] + model.markers.get(name, model.unknown)
    path = [int(now.argmax())]
    for t in range(len(lines) - 1, 0, -1):
        path.append(int(came[t, path[-1]]))
    return path[::-1]


def parse(text: str, model: SpeakerModel) -> list[dict[str, str]]:
    """Turns (role, text) of a transcript; a turn's marker is not part of its text."""
    turns: list[dict] = []
    lines = text.split("\n")
    for line, state in zip(lines, speakers(lines, model), strict=True):
        if state % 2 == 0 or not turns:
            turns.append({"role": ROLES[state // 2], "lines": [line[marker(line)[1]:]]})
        else:
            turns[-1]["lines"].append(line)
    return [{"role": t["role"], "text": "\n".join(t["lines"]).strip()} for t in turns]


def render(turns: list[dict[str, str]]) -> str:
    """The canonical form: each turn between a line that names its role and an end mark."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def format_chats(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """One row per transcript: id, turns (array of role and text) and chat, their canonical rendering.

    ``transcripts`` needs id and text; other columns are ignored.  A null, empty or blank text has no turns
    and an empty chat; repeated rows are parsed each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [parse(t, model) if t and t.strip() else [] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(turns, kind), pa.array(map(render, turns), pa.string())], ["id", "turns", "chat"])

    kind = transcripts.schema["id"].dataType.simpleString()
    return transcripts.select("id", F.col("text").cast("string")).mapInArrow(run, f"id {kind}, turns array<struct<role:string,text:string>>, chat string")
