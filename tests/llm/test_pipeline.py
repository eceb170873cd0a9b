"""The corpus pipeline on a small folder: every stage's decisions take effect and clean documents stay."""

import numpy as np

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    # Texts, insults and credentials made up for this test.
    random = np.random.default_rng(2)
    prose = lambda n: " ".join("".join(random.choice(["ka", "to", "mi", "ru", "se", "lo"], 3)) for _ in range(n))
    item = prose(30)
    rows = {i: prose(60) for i in range(300)}
    for i in range(0, 100):
        rows[i] = f"{rows[i]} rotter {prose(5)} rotter"
    rows |= {400: rows[200], 401: rows[200] + " end", 402: f"{prose(20)} {item} {prose(20)}", 403: f"{prose(30)} password: hunter22x"}
    rows |= {404: None, 405: "", 406: "12"}
    docs = [(i, text, "xa" if i % 2 else "xb", "s", len(text or "")) for i, text in rows.items()] + [(250, rows[250], "xb", "s", len(rows[250]))]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i < 100)) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r for r in result.collect()}
    assert result.count() == len(kept)
    assert not set(kept) & set(range(100)) and 402 not in kept
    assert len(set(kept) & {200, 400, 401}) == 1
    assert set(kept) >= set(range(100, 300)) - {200} | {403, 404, 405, 406}
    assert kept[403].text.endswith(" [secret]") and kept[250].text == rows[250]
    assert {"rate", "copies", "n_tokens"} <= set(result.columns) and all(r.rate >= 1 for r in kept.values())

    empty = tmp_path / "empty"
    for name, (_, schema) in tables.items():
        spark.createDataFrame([], schema).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
