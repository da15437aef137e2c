"""Test that the README examples run and that imports follow the documented package layers."""

from __future__ import annotations

import re
from pathlib import Path

from ledgerlight.plans.defaults import AS_OF

REPO_ROOT = Path(__file__).parents[1]
README = (REPO_ROOT / "README.md").read_text(encoding="utf-8")


def test_examples_run(spark, tiny_export, tmp_path):
    namespace = {
        "spark": spark,
        "export": tiny_export,
        "out": str(tmp_path),
        "now": AS_OF,
    }
    exec("\n".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL)), namespace)
    response_names = ("hits", "payees", "hourly", "indices", "drilldown", "ranked")
    for name in (*response_names, "safe_profiles", "safe_notes", "outages", "alerts"):
        assert namespace[name].take(1)


def test_packages_do_not_import_from_later_layers():
    layers = re.findall(r"^\| `([a-z]+)` \|", README, re.MULTILINE)
    for position, layer in enumerate(layers):
        for module in (REPO_ROOT / "ledgerlight" / layer).glob("*.py"):
            imported = re.findall(
                r"from ledgerlight\.(\w+)", module.read_text(encoding="utf-8")
            )
            assert not set(imported) & set(layers[position + 1 :]), module
