"""MLlib-based outcome models. Each model's ``score`` adds ``prob_a``, ``prob_d`` and ``prob_h``."""
