"""DataFrame transformations: calculation stages and the skew-resistant primitives they are built on."""
