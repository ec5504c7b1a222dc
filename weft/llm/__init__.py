"""Operations for preparing language-model training data: filtering, scoring,
de-duplication, decontamination, archives and mixing."""
