"""Jobs that each answer one question from the landed tables under a root folder.

Every job is a function ``(spark, root, ...) -> DataFrame``; nothing is collected to
the driver, so the caller decides whether to write, show or count the result.
"""
