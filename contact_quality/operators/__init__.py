"""DataFrame-to-DataFrame building blocks of the contact-quality job."""
