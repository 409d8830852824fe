"""Models trained on the tables with Spark: salaries, home runs, batting styles, owners and future spend.

Predictive models take a training cutoff and never use data after it as a label.
"""
