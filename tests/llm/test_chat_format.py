"""Chat records of every layout, formatted and read back."""

from __future__ import annotations

import hashlib
import json
import random

from pyspark.sql import functions as F

from tablewash.llm import chat_format as chats

# Made-up turns that quote the marks, with and without backslashes before them.
TEXTS = ["Hi.", "", "\\</turn> ok", "<turn>user\nno\n</turn>\n", "\\\\<turn>", "ends in \\", "\n</turn>\n", "é日本\U0001f600", "\n", "a\\nb", "</turn", '"quoted"\t\x01']


def records():
    """(record, its turns) for all layouts; None where there is nothing to read."""
    rng, made = random.Random(1), []
    for i in range(400):
        a, b, c = rng.choices(TEXTS, k=3)
        long = [(rng.choice(["user", "assistant", "system", "to\\ol\n\\n", ""]), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))]
        made += [({"prompt": a, "completion": b}, [("user", a), ("assistant", b)]), ({"response": b, "prompt": a}, [("user", a), ("assistant", b)]),
                 ({"output": b, "instruction": a, "system": c}, [("system", c), ("user", a), ("assistant", b)]),
                 ({"messages": [{"role": r, "content": t} for r, t in long]}, long)][i % 4:][:1]
    return made + [
        ({"instruction": "Add", "input": "1 2", "output": "3"}, [("user", "Add\n\n1 2"), ("assistant", "3")]),
        ({"instruction": "Sing", "input": "", "output": None}, [("user", "Sing"), ("assistant", "")]),
        ({"conversations": [{"from": "human", "value": "x"}, {"from": "gpt", "value": None}, {"from": None, "value": "y"}]},
         [("user", "x"), ("assistant", ""), ("", "y")]),
        ({"messages": []}, None), ({"text": "x"}, None), ({"prompt": "x"}, None), ([1], None), ("plain", None), (None, None)]


def test_formatted_chats_read_back(spark):
    made = records()
    df = spark.createDataFrame([(i, None if r is None else json.dumps(r), i) for i, (r, _) in enumerate(made)] + [(len(made), "{no", 0)],
                               "conv_id bigint, record string, turns int").repartition(3)
    formatted = chats.format_chats(df).cache()
    back = {r.conv_id: r for r in formatted.select("conv_id", "formatted", "loss", chats.read_turns(F.col("formatted")).alias("turns")).collect()}
    sums = {r.conv_id: r for r in chats.chat_checksums(formatted).collect()}
    assert len(back) == len(made) + 1
    for i, (_, turns) in enumerate([*made, (None, None)]):
        if turns is None:
            assert back[i].formatted is None and back[i].loss is None
            continue
        assert [tuple(t) for t in back[i].turns] == turns
        raw = back[i].formatted.encode()
        learnt = [raw[s.start:s.start + s.length].decode() for s in back[i].loss]
        assert len(learnt) == sum(r == "assistant" for r, _ in turns)
        told, said = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        assert tuple(sums[i])[1:] == (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(said),
                                      hashlib.sha256(said.encode()).hexdigest(), len(back[i].formatted))


def test_no_records(spark):
    assert chats.format_chats(spark.createDataFrame([], "conv_id bigint, record string")).count() == 0
