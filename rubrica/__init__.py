"""rubrica: Spark jobs for human evaluation of machine-written tutoring feedback.

Teachers rate generated feedback on students' wrong maths answers. The library
builds the review items from model exports and tutoring logs, draws a
reproducible balanced sample, repairs HTML / KaTeX / LaTeX damage in the texts,
works out every teacher's queue and progress, and validates, upserts, audits
and summarises the ratings -- all as DataFrame jobs over whole tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
