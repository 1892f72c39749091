"""Predefined pipelines that run on a directory of input tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Date-dependent plans take
``as_of`` or ``now``. Plans that write output take ``out_dir``; reusing a directory resumes from its
stored state, and omitting it creates a new directory in the shared scratch space.
"""
