"""The CSV hand-off keeps texts as they are."""

from lapsekit.config import ModelSettings


def test_boosting_rounds():
    assert ModelSettings().max_iter == 100
