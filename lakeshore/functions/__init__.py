"""Column expressions: cleaning rules, money arithmetic, calendar helpers, masks.

Everything here builds Spark ``Column`` objects from built-in functions, so it
stays inside whole-stage code generation and works on batch and streams alike.
"""
