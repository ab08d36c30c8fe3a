"""DataFrame transformations that produce the published metrics and audits."""
