import pkgutil
import subprocess
import sys

import convoy


def test_every_module_imports_without_a_spark_session():
    names = [m.name for m in pkgutil.walk_packages(convoy.__path__, "convoy.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
