import pytest

from darkhours.llm import decisions
from darkhours.llm.columns import row_key
from tests.llm.corpora import edge_case_rows, row_multiset


@pytest.mark.parametrize(("max_keys", "shuffles_texts"), [(4, False), (3, True)])
def test_broadcast_and_shuffle_joins_match(
    odd, monkeypatch, capsys, max_keys, shuffles_texts
):
    monkeypatch.setattr(decisions, "MAX_BROADCAST_KEYS", max_keys)
    keys_df = odd.filter("doc_id IN (1, 5) OR doc_id IS NULL").select(*row_key())
    matched_rows = row_multiset(
        row for row in edge_case_rows() if row[0] in (1, 5, None)
    )
    for filter_fn, expected in (
        (decisions.only_rows, matched_rows),
        (decisions.without_rows, row_multiset(edge_case_rows()) - matched_rows),
    ):
        result_df = filter_fn(odd, keys_df)
        result_df.explain()
        assert ("hashpartitioning" in capsys.readouterr().out) == shuffles_texts
        assert result_df.dtypes == odd.dtypes
        assert row_multiset(result_df.select("doc_id", "text")) == expected
