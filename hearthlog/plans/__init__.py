"""The jobs. Each takes a session and a data folder and returns a DataFrame; those that store tables take `out_dir`.

Next to each `jobs.py` lie SQL files that state the same results in the plainest way, without regard to scale.
"""
