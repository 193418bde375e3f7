"""Functions that run on Python workers must not need the package on the workers' path."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark import cloudpickle

from hydromart.functions.text import fold_name


def test_functions_unpickle_without_the_package():
    payload = cloudpickle.dumps(fold_name)
    code = ("import pickle, sys; f = pickle.loads(sys.stdin.buffer.read()); "
            "print(f('  A  b '))")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], input=payload, capture_output=True,
                         cwd=tempfile.gettempdir(), env=env, check=True)
    assert out.stdout.decode().strip() == "a b"
