"""The retail model's layers, stated in terms of the generic operators."""
