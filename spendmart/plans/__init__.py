"""Table builders (dimensions and facts) and the pipelines that compose them."""
