"""Column-expression building blocks: text helpers, wikitext rules, locales."""
