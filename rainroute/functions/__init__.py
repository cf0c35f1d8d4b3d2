"""Column expressions. All run in the JVM and are safe in ANSI mode: invalid input returns null instead of raising."""
