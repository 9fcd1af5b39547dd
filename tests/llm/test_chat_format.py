"""Chat records of many layouts read back as the turns that went in.  All turns are made up."""

import json

from lakezones.llm.chat_format import CONTROL, canonical_turns, format_chats, read_back

HOSTILE = "".join(CONTROL) + "\\</s>\\\\[INST]<\\s><<s>>$1"
RECORDS = [
    ({"messages": [{"role": "system", "content": "be kind"}, {"role": "user", "content": HOSTILE}, {"role": "assistant", "content": HOSTILE}]},
     [("system", "be kind"), ("user", HOSTILE), ("assistant", HOSTILE)]),
    ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": None}, {"from": "gpt", "value": "ho"}], "id": 7},
     [("user", "hi"), ("assistant", ""), ("assistant", "ho")]),
    ({"prompt": "a\n\nb", "completion": "", "meta": {"role": "x"}}, [("user", "a\n\nb"), ("assistant", "")]),
    ({"output": "o", "instruction": "i", "input": "more"}, [("user", "i"), ("user", "more"), ("assistant", "o")]),
    ({"dialog": [{"speaker": HOSTILE, "text": "Été 😀"}]}, [(HOSTILE, "Été 😀")]),
    ({"unknown": 1}, None), ("no JSON {", None), (None, None), ({"messages": []}, None),
]


def test_turns_and_loss_mask_read_back(spark):
    rows = [(n, r if r is None or isinstance(r, str) else json.dumps(r), "x") for n, (r, _) in enumerate(RECORDS)]
    chats = spark.createDataFrame(rows, "conv_id bigint, record string, formatted string")
    found = {r.conv_id: r for r in read_back(format_chats(canonical_turns(chats))).collect()}
    for number, (_, turns) in enumerate(RECORDS):
        row = found[number]
        if turns is None:
            assert row.turns is None and row.layout is None and row.formatted is None
            continue
        assert [tuple(t) for t in row.turns] == turns
        assert row.learned == [text for role, text in turns if role == "assistant"]
        assert [row.formatted.count(c) for c in CONTROL] == [len(turns)] * 3 + [0] * (len(CONTROL) - 3)


def test_empty_table(spark):
    assert read_back(format_chats(canonical_turns(spark.createDataFrame([], "record string")))).count() == 0
