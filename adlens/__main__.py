"""Command-line entry: ``python -m adlens <job> ...`` or ``spark-submit -m``-style.

Run ``python -m adlens --help`` for the jobs and their arguments.
"""

from adlens.cli import main

if __name__ == "__main__":
    main()
