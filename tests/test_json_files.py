"""JSON files whose lines are broken, or whose members collide, read back without a loss."""

import json

import pytest

from quadra.plans.json_jobs import scan_documents
from quadra.sources.json_listings import read_json_listings, scan_json

GOOD = [{"preco": i, "geo": {"uf": "PR"}} for i in range(5)]


def _file(folder, name, text):
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)
    return f"{folder}/{name}"


@pytest.mark.parametrize("broken", ['{"preco": 1', "[", "null", "]", '{} x', "{'preco': 1}"])
@pytest.mark.parametrize("place", [0, 3])
def test_a_broken_line_costs_one_record(spark, workdir, broken, place):
    lines = [json.dumps(g) for g in GOOD]
    path = _file(workdir, "a.json", "\n".join([*lines[:place], broken, "", *lines[place:]]) + "\n")
    found, rejects = scan_json(spark, path, f"{workdir}/records")
    assert sorted((r.preco, r.geo_uf) for r in found.collect()) == [(i, "PR") for i in range(5)]
    assert [r.value for r in rejects.collect()] == [broken]


@pytest.mark.parametrize("indent", [None, 0, 2])
def test_documents_and_lines_in_one_folder(spark, workdir, indent):
    nested = [{"preco": 7, "rooms": [{"m2": 1}, {"m2": 2}]}, {"preco": 8}]
    _file(workdir, "doc one+.json", json.dumps(nested, indent=indent))
    _file(workdir, "compact.json", "[" + ",\n".join(json.dumps(g) for g in GOOD) + "\n]")
    _file(workdir, "single.json", json.dumps({"preco": 9}, indent=indent))
    _file(workdir, "lines.json", json.dumps({"preco": 10}) + "\n" + json.dumps({"preco": 11}))
    _file(workdir, "broken.json", json.dumps(GOOD, indent=2)[:-3])  # cut off: made-up damage
    found, rejects = scan_json(spark, f"{workdir}/*.json", f"{workdir}/records")
    assert sorted(r.preco for r in found.collect()) == [0, 1, 2, 3, 4, 7, 8, 9, 10, 11]
    assert {r.file.rsplit("/")[-1] for r in rejects.collect()} == {"broken.json"}


def test_members_that_collide_keep_their_values(spark, workdir):
    clash = {"x.y": 1, "x": {"y": 2, "Y": 3}, "x.y_2": 4}
    path = _file(workdir, "a.json", json.dumps(clash))
    row = read_json_listings(spark, path, sep=".").first()
    assert sorted(row) == [1, 2, 3, 4] and row["x.y"] == 1 and row["x.y_2"] == 4
    documents = spark.createDataFrame([(1, json.dumps([clash | {"bairro": "a", "finalidade": "Venda"}]))], "doc_id long, content string")
    assert scan_documents(spark, documents, f"{workdir}/out").count() == 1
