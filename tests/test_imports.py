"""Every module imports without a Spark session (no work at import time)."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import importlib, pkgutil, streetlens
names = [m.name for m in pkgutil.walk_packages(streetlens.__path__, "streetlens.")]
for name in names:
    importlib.import_module(name)
from pyspark import SparkContext
assert SparkContext._active_spark_context is None
print(len(names))
"""


def test_modules_import_without_a_session():
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT], cwd=REPO, capture_output=True, text=True, timeout=300, check=True
    )
    assert int(out.stdout.strip().splitlines()[-1]) >= 20
