"""The ad report: its plan, the tables it is built from, and the jobs that publish it."""
