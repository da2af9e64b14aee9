"""Test that the README's Python examples run as written."""

import re
from pathlib import Path

from shelftime.sources.tables import read_table


def test_examples_produce_one_prediction_per_listing(spark, awkward_dir, tmp_path):
    namespace = {
        "listings": read_table(spark, awkward_dir, "listings_train"),
        "labels": read_table(spark, awkward_dir, "listing_labels"),
        "folder": str(tmp_path),
    }
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert len(namespace["predictions"].collect()) == namespace["listings"].count()
