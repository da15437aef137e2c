"""Smoke test for the examples in the package README."""

from __future__ import annotations

import re
from importlib import resources


def test_examples_run(spark, tiny_export, tmp_path):
    readme = (resources.files("ledgerlight.llm") / "README.md").read_text(
        encoding="utf-8"
    )
    namespace = {"spark": spark, "corpus": tiny_export, "out": str(tmp_path)}
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    for df_name in (
        "civil",
        "anonymous",
        "quoting",
        "nearby",
        "recounted",
        "sequences",
    ):
        assert namespace[df_name].take(1)
