"""Query plans: each public function takes ``(spark, folder)``, reads the tables
of that data folder and returns the result DataFrame without running it.

Pipelines that write (``run_*``) take their input and output paths explicitly.
"""
