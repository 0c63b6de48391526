"""Models trained on plays, each with a companion evaluation function.

Predictive models take a cutoff date: they train on the UTC days before it and are evaluated on later plays.
"""
