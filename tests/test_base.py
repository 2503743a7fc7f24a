"""Building blocks on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import json

from small_tables import tables, time
from trialscope.plans import attributes


def test_positions_come_from_valid_json_only(spark):
    # Deliberately broken texts, made up for the test.
    texts = {'{"position":"CEO"}': "CEO", ' {"n": [1, {}], "position" : "Due\\u00f1o "} ': "Dueño ", '{"position":"A","n":{"position":"B"}}': "A",
             "{'position':'CEO'}": None, '{"position":"CEO"} tail': None, '{"position":"CEO"}]': None, '{"position":"CEO"}] [1': None,
             '{"position":"CEO"},{}': None, '{"position":"CEO"': None, '{"position":"CEO",}': None, '{"position":"CEO","n":NaN}': None,
             '{"position":null}': None, "{}": None, "": None, "null": None}
    users = [{"id": n, "idcompany": n, "idlocal": 1, "metadata": text} for n, text in enumerate([*texts, None])]
    found = {r.id_company: r.position for r in attributes.user_position(spark, tables(spark, app_users=users)).collect()}
    assert found == dict(enumerate([*texts.values(), None]))
    assert [json.loads(text)["position"] for text in texts if texts[text]] == [p for p in texts.values() if p]
