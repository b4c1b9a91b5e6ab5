"""DataFrame -> DataFrame operators, the same for batch and streaming where stateless."""
